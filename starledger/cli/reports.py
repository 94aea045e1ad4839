"""Reporting commands that print or save a result."""

from __future__ import annotations

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from starledger.analytics.monthly import build_monthly_rankings
from starledger.cli import options
from starledger.cli.options import Command, option, present
from starledger.plans.registry import get_queries_by_name
from starledger.sinks.averages import read_averages
from starledger.sinks.lake import open_table
from starledger.sinks.reviews import read_reviews
from starledger.streaming import monitoring


def answer(spark: SparkSession, args: Namespace) -> None:
    """List a month's best, worst and rising products from the review table."""
    rankings_df = build_monthly_rankings(
        read_reviews(open_table(spark, args.table)), args.month, args.length
    )
    present(rankings_df.orderBy("question", "place"), args)


def show(spark: SparkSession, args: Namespace) -> None:
    """Read a job's output table."""
    present(open_table(spark, args.folder).read(), args)


def averages(spark: SparkSession, args: Namespace) -> None:
    """Read the monthly averages that follow-averages or maintain-averages keeps."""
    present(read_averages(spark, args.folder), args)


def trending(spark: SparkSession, args: Namespace) -> None:
    """List the products with a burst of ratings, from the table that follow-activity keeps."""
    activity_df = open_table(spark, args.folder).read()
    present(
        monitoring.get_trending_products(activity_df, args.minutes, args.min_messages),
        args,
    )


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the data folders in a table's current snapshot; any others hold old versions."""
    for folder in open_table(spark, args.folder).folders():
        print(folder)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    query_fn = get_queries_by_name()[args.name]
    cli_params = {
        name: getattr(args, name) for name in ("month", "length", "min_ratings", "url")
    }
    query_kwargs = {
        name: value for name, value in cli_params.items() if value is not None
    }
    unsupported = sorted(
        query_kwargs.keys() - inspect.signature(query_fn).parameters.keys()
    )
    if unsupported:
        raise SystemExit(f"{args.name} takes no {' and no '.join(unsupported)}")
    result_df = query_fn(spark, args.data_dir, **query_kwargs)
    if "place" in result_df.columns[:3] and not args.save:
        result_df = result_df.orderBy(
            *result_df.columns[: result_df.columns.index("place") + 1]
        )
    present(result_df, args)


_FOLDER_OPTION = option("folder", "the folder of the table")
_BURST_OPTIONS = (
    option(
        "--minutes",
        "the length of the sliding window",
        type=options.positive,
        default=5,
    ),
    option(
        "--min-messages",
        "the fewest messages in a burst",
        type=options.positive,
        default=10,
    ),
)
_QUERY_OPTIONS = (
    option(
        "name",
        "one of the queries below",
        choices=sorted(get_queries_by_name()),
        metavar="name",
    ),
    option("data_dir", "the folder that holds ratings.parquet and the other tables"),
    option("--month", "the month, written YYYY-MM", type=options.month),
    option("--length", "the length of each list", type=options.positive),
    option(
        "--min-ratings", "how many ratings it takes to qualify", type=options.positive
    ),
    option("--url", "the JDBC address of the database"),
)
_QUERY_DESCRIPTIONS = "\n".join(
    f"{name}\n    {query_fn.__doc__.splitlines()[0]}"
    for name, query_fn in get_queries_by_name().items()
)

COMMANDS = (
    Command(answer, (options.TABLE, options.MONTH, options.LENGTH, *options.RESULT)),
    Command(show, (_FOLDER_OPTION, *options.RESULT)),
    Command(averages, (_FOLDER_OPTION, *options.RESULT)),
    Command(trending, (_FOLDER_OPTION, *_BURST_OPTIONS, *options.RESULT)),
    Command(folders, (_FOLDER_OPTION,)),
    Command(query, (*_QUERY_OPTIONS, *options.RESULT), epilog=_QUERY_DESCRIPTIONS),
)
