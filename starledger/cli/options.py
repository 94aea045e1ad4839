"""Command definition helpers and shared CLI options."""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.metadata import LAYOUTS, PARQUET_LAYOUT, read_metadata
from starledger.sources.ratings import FORMATS, read_ratings

Option = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand whose name and help text come from its handler's name and docstring."""

    run: Callable[[SparkSession, argparse.Namespace], None]
    options: Sequence[Option]
    epilog: str | None = None

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        """Register this command and its options as a subparser."""
        name = self.run.__name__.replace("_", "-")
        help_text = self.run.__doc__
        parser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            epilog=self.epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for flag, kwargs in self.options:
            parser.add_argument(flag, **kwargs)
        parser.set_defaults(run=self.run)


def option(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a command argument; ``kwargs`` are passed to ``add_argument``."""
    default_suffix = " (default: %(default)s)" if kwargs.get("default") else ""
    return flag, {"help": help_text + default_suffix, **kwargs}


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required :func:`option`."""
    return option(flag, help_text, required=True, **kwargs)


def month(text: str) -> dt.date:
    """Parse ``YYYY-MM`` into the first day of that month."""
    return dt.datetime.strptime(text, "%Y-%m").date()


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def key_value(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


KEY_VALUE_KWARGS = {
    "type": key_value,
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
}

MONTH = required("--month", "the month, written YYYY-MM", type=month)
LENGTH = option("--length", "the length of each list", type=positive, default=5)
OUTPUT = required("--output", "the folder of the table to write")
QUARANTINE = required("--quarantine", "the folder of the table for rejected input")
TABLE = required("--table", "the folder of the review table")
TABLE_NAME = option(
    "--table-name", "the review table's name in a database", default="reviews"
)
FURTHER_FIELDS = option(
    "--further-fields",
    "the index keeps undeclared fields of JSON metadata",
    action="store_true",
)
METADATA = (
    required("--metadata", "the product metadata"),
    option(
        "--metadata-layout",
        "how the metadata is stored",
        choices=LAYOUTS,
        default=PARQUET_LAYOUT,
    ),
)
RATINGS = (
    required("--ratings", "the ratings file or folder"),
    option(
        "--ratings-format",
        "how the ratings are stored",
        choices=FORMATS,
        default=PARQUET_LAYOUT,
    ),
)
RESULT = (
    option(
        "--save", "write the result to this new Parquet folder instead of printing it"
    ),
    option("--rows", "how many rows to print", type=positive, default=100),
)


def read_metadata_from_args(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the product metadata specified by the ``METADATA`` options."""
    return read_metadata(spark, args.metadata, args.metadata_layout)


def read_ratings_from_args(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the ratings specified by the ``RATINGS`` options."""
    return read_ratings(spark, args.ratings, args.ratings_format)


def present(df: DataFrame, args: argparse.Namespace) -> None:
    """Write ``df`` to Parquet or print it, according to the ``RESULT`` options."""
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)
