"""Register CLI commands and build streams, tables and rules from their arguments."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelpulse.models.toxicity import ModelScorer
from reelpulse.operators.scoring import KeywordScorer, LexiconScorer, Scorer
from reelpulse.rules import BuzzRules, ToxicityRules
from reelpulse.scaling.side_table import SideTable
from reelpulse.schemas import TABLE_SCHEMAS
from reelpulse.sinks.outputs import ConnectorSink
from reelpulse.sinks.tables import AppendTable, CatalogTable, DailyTable, Sink
from reelpulse.sources.feeds import FeedColumns, open_feed, wall_clock
from reelpulse.sources.graph_files import read_live_graph
from reelpulse.streaming.runtime import Job, StreamSettings


@dataclass(frozen=True)
class Call:
    """The SparkSession and parsed arguments for one command invocation."""

    spark: SparkSession
    args: Namespace

    def feed(self, location: str | None = None) -> DataFrame:
        """Open the message stream at ``location`` (default: ``--input``) using the input source settings."""
        args = self.args
        source_args = location or args.input, args.input_format, dict(args.input_option)
        columns = FeedColumns(*args.input_columns) if args.input_columns else None
        return open_feed(self.spark, *source_args, columns, args.input_schema)

    def read(self, location: str, schema_name: str) -> DataFrame:
        """Read ``location`` as Parquet if it contains a slash or ends in ``.parquet``, otherwise as a catalog table."""
        if "/" in location or location.endswith(".parquet"):
            return (
                self.spark.read.schema(TABLE_SCHEMAS[schema_name])
                .parquet(location)
                .select(*TABLE_SCHEMAS[schema_name].names)
            )
        return self.spark.table(location).select(*TABLE_SCHEMAS[schema_name].names)

    def graph(self) -> SideTable:
        return read_live_graph(self.spark, self.args.graph)

    def table(self) -> AppendTable:
        return AppendTable(self.spark, self.args.output, name=self.args.table_name)

    def sink(self) -> Sink:
        if self.args.connector:
            options = {"path": self.args.output, **dict(self.args.connector_option)}
            return ConnectorSink(self.args.connector, options, self.args.batch_column)
        if not self.args.catalog:
            return DailyTable(self.spark, self.args.output, name=self.args.table_name)
        if not self.args.checkpoint:
            raise SystemExit("--catalog needs --checkpoint")
        return CatalogTable(self.spark, self.args.output)

    def settings(self) -> StreamSettings:
        clock = wall_clock(self.spark) if self.args.wall_clock else None
        return StreamSettings(
            self.args.checkpoint or f"{self.args.output}/_checkpoint",
            self.args.disorder_ms,
            clock,
        )

    def buzz_rules(self) -> BuzzRules:
        return BuzzRules(self.args.watch_cut_ms, self.args.min_count)

    def toxicity_rules(self) -> ToxicityRules:
        return ToxicityRules(
            self.args.score_cut, self.args.ratio_cut, self.args.window_ms
        )

    def scorer(self) -> Scorer:
        if self.args.model:
            return ModelScorer(self.args.model)
        if self.args.terms:
            return LexiconScorer(self.read(self.args.terms, "moderation_terms"))
        return KeywordScorer(noise_sd=self.args.noise_sd)

    def run(self, job: Job) -> None:
        if self.args.catch_up:
            job.catch_up()
        else:
            job.run(self.args.trigger_ms)


Command = Callable[[Call], None]
OptionAdder = Callable[[ArgumentParser], object]


class CommandRegistry:
    """Registry of subcommands. Each takes its name from its function and its help text from the docstring."""

    def __init__(self) -> None:
        self._declared: list[
            tuple[Command, tuple[OptionAdder, ...], dict[str, str]]
        ] = []

    def add(
        self, *option_groups: OptionAdder, **required_options: str
    ) -> Callable[[Command], Command]:
        """Return a decorator that registers a command. ``required_options`` maps option names to help text."""

        def register(command: Command) -> Command:
            self._declared.append((command, option_groups, required_options))
            return command

        return register

    def add_to(self, add_parser: Callable[..., ArgumentParser]) -> None:
        for command, option_groups, required_options in self._declared:
            parser = add_parser(
                _to_kebab_case(command.__name__),
                help=summary(command),
                description=summary(command),
            )
            parser.set_defaults(run=command)
            for name, help_text in required_options.items():
                parser.add_argument(
                    f"--{_to_kebab_case(name)}", required=True, help=help_text
                )
            for add_options in option_groups:
                add_options(parser)


def summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
