"""Command-line interface: one subcommand per job, plus ``query`` for the built-in queries."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from barframe.cli import batch, streams
from barframe.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the subcommand, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog="barframe", description="Market time-series analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        command.add_to(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barframe").setLevel(logging.INFO)
    try:
        args.run(spark or build_session(), args)
    except (AnalysisException, FileNotFoundError) as error:
        # Missing path, table or column. Report only the first line; the rest is the query plan.
        raise SystemExit(f"barframe: {str(error).splitlines()[0]}") from error
