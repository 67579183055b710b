"""Shared CLI options and factories that build objects from the parsed arguments."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tapewatch.functions.times import SECOND
from tapewatch.operators.rules import RuleConfig
from tapewatch.plans.readers import AlertLogReader
from tapewatch.schemas import ALERT, EXECUTION, QUOTE, TABLE_SCHEMAS
from tapewatch.sources.logs import open_log
from tapewatch.sources.senders import HttpSender, OutageSender, Sender, accept_all
from tapewatch.streaming.job import Mode, StreamJob

RECORD_TYPES = {"quotes": QUOTE, "executions": EXECUTION, "alerts": ALERT}

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]


class Command(NamedTuple):
    """A subcommand whose name and help text come from the name and docstring of ``action``."""

    action: Action
    options: tuple[Option, ...]


def command(*options: Option) -> Callable[[Action], Command]:
    return lambda action: Command(action, options)


def option(*names: str, **kwargs) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def table(name: str, help_text: str, required: bool = True) -> Option:
    return option(f"--{name}", metavar="PATH", required=required, help=help_text)


def log(name: str, help_text: str) -> Option:
    help_text = f"{help_text}: a Parquet folder or kafka://host:port/topic"
    return option(
        f"--{name}", metavar="LOG", required=True, type=open_log, help=help_text
    )


JOB_FOLDER_OPTION = table("job-folder", "shared folder for the job's progress")
READER_OPTIONS = (
    log("alerts", "the alert log"),
    option("--group", required=True, help="the reader group"),
    table("commits", "table of reader positions"),
    table("inbox", "the group's table of alerts read"),
)


def build_reader(args: Namespace) -> AlertLogReader:
    return AlertLogReader(args.group, args.commits, args.inbox, args.alerts.partitions)


def read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet table at ``path`` using the schema of the standard table ``table_name``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def seconds(text: str) -> int:
    return round(float(text) * SECOND)


def job_options(start: str = "earliest", every: str = "1") -> Option:
    def add_arguments(parser: ArgumentParser) -> None:
        JOB_FOLDER_OPTION(parser)
        group = parser.add_argument_group("running")
        group.add_argument(
            "--mode",
            choices=[mode.value for mode in Mode],
            default=Mode.LIVE.value,
            help="run until stopped, handle what is new and stop, or finish a backlog for good",
        )
        group.add_argument(
            "--start",
            choices=["earliest", "latest"],
            default=start,
            help="where the first run begins to read (default: %(default)s)",
        )
        group.add_argument(
            "--rows-per-step",
            type=int,
            metavar="N",
            help="rows of piled-up work per commit",
        )
        for name, default, help_text in (
            ("--every", every, "between live micro-batches"),
            ("--tolerance", "5", "of disorder allowed on each input"),
            ("--idle-after", "5", "of silence after which an input isn't waited for"),
        ):
            help_text = f"seconds {help_text} (default: %(default)s)"
            group.add_argument(
                name, type=seconds, default=default, metavar="N", help=help_text
            )

    return add_arguments


def build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    return StreamJob(
        spark,
        args.job_folder,
        Mode(args.mode),
        every=args.every,
        tolerance=args.tolerance,
        idle_after=args.idle_after,
        from_latest=args.start == "latest",
        rows_per_step=args.rows_per_step,
    )


def rule_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("rules")
    for field in fields(RuleConfig):
        name = f"--{field.name.replace('_', '-')}"
        group.add_argument(
            name,
            type=field.type,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def build_rules(args: Namespace) -> RuleConfig:
    return RuleConfig(
        **{field.name: getattr(args, field.name) for field in fields(RuleConfig)}
    )


def sender_options(in_cycles: bool, required: bool = True) -> Option:
    def add_arguments(parser: ArgumentParser) -> None:
        parser.set_defaults(outages=None)
        group = parser.add_mutually_exclusive_group(required=required)
        group.add_argument("--url", help="post notifications to this address")
        group.add_argument(
            "--dry-run", action="store_true", help="post nothing; accept everything"
        )
        if in_cycles:
            group.add_argument(
                "--outages", metavar="PATH", help="post nothing; fail during these"
            )

    return add_arguments


def build_sender(spark: SparkSession, args: Namespace) -> Sender | None:
    if args.outages:
        return OutageSender(read(spark, args.outages, "receiver_outages"))
    if args.url:
        return HttpSender(args.url)
    return accept_all if args.dry_run else None
