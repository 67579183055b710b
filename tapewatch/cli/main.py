"""Trade surveillance on Spark."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tapewatch.catalog import TOPICS
from tapewatch.cli import batch_commands, stream_commands


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tapewatch", description=__doc__)
    parser.add_argument(
        "--list-queries", action="store_true", help="describe what query can run"
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND")
    for action, options in stream_commands.COMMANDS + batch_commands.COMMANDS:
        name = action.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_option in options:
            add_option(subparser)
    return parser


def _list_queries() -> None:
    for topic, queries in TOPICS.items():
        print(topic)
        for query in queries:
            print(f"  {query.__name__:34}{query.__doc__}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.list_queries:
        _list_queries()
        return
    if args.command is None:
        parser.error("name a command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapewatch").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tapewatch {args.command}").getOrCreate()
    try:
        args.action(spark, args)
    except KeyboardInterrupt:
        parser.exit(130, "interrupted\n")
