"""Monthly product averages, updated incrementally from the rating stream."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.operators.parsing import arrival_order, filter_valid_lines
from starledger.schemas import ARRIVAL_SCHEMA, PAIR_KEY
from starledger.sinks.averages import IncrementalAverages
from starledger.streaming.runner import StreamRun


def maintain_monthly_averages(
    messages: DataFrame, output: str, run: StreamRun
) -> IncrementalAverages:
    """Update the averages after each batch, using the last message per reviewer and product."""
    averages = IncrementalAverages(
        messages.sparkSession, output, PAIR_KEY, ARRIVAL_SCHEMA
    )
    averages.ensure()

    def process_batch(ratings: DataFrame, batch_id: str) -> None:
        averages.upsert(ratings, batch_id, arrival="arrival")

    columns = [
        arrival_order().alias("arrival"),
        *PAIR_KEY,
        "overall",
        "review_date_time",
    ]
    run.consume(
        filter_valid_lines(messages).select(*columns),
        process_batch,
        averages.ratings,
        averages.totals,
    )
    return averages
