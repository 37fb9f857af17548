"""Helpers for declaring CLI commands, and their shared options."""

import datetime as dt
from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

Option = tuple[str, dict[str, Any]]


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Build an ``argparse`` argument spec. A flag is required unless it has a default or an action."""
    if name.startswith("--") and not {"default", "action"} & set(kwargs):
        kwargs["required"] = True
    return name, {"help": description, **kwargs}


class Command:
    """A CLI subcommand that takes its name and help text from its handler's name and docstring."""

    def __init__(
        self, run: Callable[[SparkSession, Namespace], None], *options: Option
    ):
        self._run = run
        self._options = options

    def add_to(self, subparsers: Any) -> None:
        """Register the command on the object returned by ``add_subparsers``."""
        help_text = self._run.__doc__
        parser = subparsers.add_parser(
            self._run.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        for name, kwargs in self._options:
            parser.add_argument(name, **kwargs)
        parser.set_defaults(run=self._run)


def key_and_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, value = text.split("=", 1)
    return key, value


OUTPUT = option("--output", "folder that holds the job's tables")
EXPORTS = option("--exports", "folder of vendor files, or a Parquet table of them")
TICKERS = option(
    "--tickers",
    "text file with one ticker per line, or a Parquet table of basket members",
)
HISTORY = option(
    "--history",
    "CSV histories in order of precedence, or one Parquet history",
    nargs="+",
)
FIRST_HISTORY = option(
    "--history",
    "histories to start from while the output has none",
    nargs="+",
    default=[],
)
RUN_DATE = option(
    "--run-date",
    "yyyy-mm-dd; today by default",
    type=dt.date.fromisoformat,
    default=dt.date.today(),
)
SHARED_LOGS = option(
    "--logs",
    "folder of the three logs, which baskets may share; the output by default",
    default=None,
)
KEYS = option("--keys", "columns of the business key", nargs="+")
LOADED_AT = option(
    "--loaded-at", "column with a version's load time", default="load_timestamp"
)
