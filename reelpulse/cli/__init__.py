"""Run streaming jobs, batch jobs and predefined queries. Configure resources through spark-submit."""

from argparse import ArgumentParser
from collections.abc import Sequence

from reelpulse.cli import batch, live
from reelpulse.cli.call import Call, summary
from reelpulse.plans.registry import discover_queries
from reelpulse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="reelpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    live.commands.add_to(subparsers.add_parser)
    batch.commands.add_to(subparsers.add_parser)
    subparsers.add_parser("list", help="List the ready-made queries.")

    args = parser.parse_args(argv)
    if getattr(args, "connector", None) and not args.checkpoint:
        parser.error("--connector needs --checkpoint")
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name}: {summary(query)}")
    else:
        args.run(Call(build_session(f"reelpulse {args.command}"), args))
