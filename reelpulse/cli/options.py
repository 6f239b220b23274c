"""Option groups shared by several CLI commands."""

from argparse import ArgumentParser, ArgumentTypeError

from reelpulse.rules import BUZZ, TOXICITY
from reelpulse.streaming.runtime import WATERMARK_DELAY_MS, TRIGGER_MS


def stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder or topic of the message feed"
    )
    parser.add_argument(
        "--input-format",
        default="parquet",
        help="parquet (default) or any other streaming source",
    )
    metavars = ("ID", "TIME", "PAYLOAD")
    parser.add_argument(
        "--input-columns",
        nargs=3,
        metavar=metavars,
        help="what the source calls the feed's columns",
    )
    parser.add_argument(
        "--input-schema",
        help="the source's own columns and types, if it cannot tell them",
    )
    _add_key_value_option(parser, "--input-option", "option of the streaming source")
    parser.add_argument(
        "--checkpoint",
        help="shared folder for progress and state (default: OUTPUT/_checkpoint)",
    )
    parser.add_argument(
        "--catch-up", action="store_true", help="process what has arrived, then stop"
    )
    _add_numeric_option(parser, "--trigger-ms", TRIGGER_MS, "time between batches")
    _add_numeric_option(
        parser,
        "--disorder-ms",
        WATERMARK_DELAY_MS,
        "how far out of publish order the feed may deliver",
    )
    parser.set_defaults(wall_clock=False)


def clock(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--wall-clock",
        action="store_true",
        help="close windows even while the feed is silent",
    )


def output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder of the output table, created if absent"
    )


def table(parser: ArgumentParser) -> None:
    output(parser)
    parser.add_argument(
        "--table-name",
        help="also register the output table in the catalog under this name",
    )


def sink(parser: ArgumentParser) -> None:
    table(parser)
    sink_group = parser.add_mutually_exclusive_group()
    sink_group.add_argument(
        "--catalog",
        action="store_true",
        help="OUTPUT names a table of the catalog to append to",
    )
    sink_group.add_argument(
        "--connector",
        help="write through this Spark data source, with OUTPUT as its path",
    )
    parser.add_argument(
        "--batch-column",
        help="let the connector add this column, to tell retried batches by",
    )
    _add_key_value_option(parser, "--connector-option", "option of the connector")


def buzz_rules(parser: ArgumentParser) -> None:
    _add_numeric_option(
        parser,
        "--watch-cut-ms",
        BUZZ.watch_cut_ms,
        "a like counts if watched longer than this",
    )
    _add_numeric_option(
        parser, "--min-count", BUZZ.min_count, "notify from this count on"
    )


def alert_lines(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--alerts",
        help="folder for alert lines (default: CHECKPOINT/alert-lines), or - to print them",
    )


def toxicity_rules(parser: ArgumentParser) -> None:
    _add_numeric_option(parser, "--window-ms", TOXICITY.window_ms, "length of a window")
    _add_numeric_option(
        parser, "--score-cut", TOXICITY.score_cut, "a comment is toxic above this score"
    )
    _add_numeric_option(
        parser,
        "--ratio-cut",
        TOXICITY.ratio_cut,
        "a post is flagged above this toxic share",
    )
    scorer_group = parser.add_mutually_exclusive_group()
    scorer_group.add_argument(
        "--terms", help="score with this term table instead of the built-in keywords"
    )
    scorer_group.add_argument(
        "--model", help="score with the classifier saved in this folder"
    )
    scorer_group.add_argument(
        "--noise-sd",
        type=float,
        default=0.0,
        help="add Gaussian noise to the keyword score",
    )


def _add_numeric_option(
    parser: ArgumentParser, flag: str, default: float, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=type(default),
        default=default,
        help=f"{help_text} (default: {default})",
    )


def _add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        action="append",
        type=_parse_key_value,
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
