"""Append-only streaming jobs that write a row for each incoming purchase."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.models.forest import Forest
from sheetmart.plans.master import Master
from sheetmart.plans.pricing import with_predictions
from sheetmart.schema import (
    ACTUAL_PRICE,
    DURATION,
    FACT_COLUMNS,
    PREDICTED_PRICE,
    PRICE,
    SOURCE_ORDER_COLUMNS,
)
from sheetmart.sources.warehouse import Transaction
from sheetmart.streaming.sink import StreamSink


def append_facts(
    sink: StreamSink, revenue: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Clean incoming revenue rows, join them to the static profiles and append them to `fact`."""
    master = Master.of(revenue, profiles).for_many_batches()

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append("fact", replace(master, purchases=batch_df).rows(*FACT_COLUMNS))

    return sink.run("fact", master.purchases, write_batch)


def score_prices(
    sink: StreamSink, revenue: DataFrame, profiles: DataFrame, forest: Forest
) -> DataFrame:
    """Score incoming master rows with the forest model and append them to `scored_prices`."""
    master = Master.of(revenue, profiles).for_many_batches()
    residual = (F.col(ACTUAL_PRICE) - F.col(PREDICTED_PRICE)).alias("residual")

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        scored = with_predictions(
            replace(master, purchases=batch_df).rows(DURATION, PRICE), forest
        )
        txn.append(
            "scored_prices",
            scored.select(
                *SOURCE_ORDER_COLUMNS, ACTUAL_PRICE, PREDICTED_PRICE, residual
            ),
        )

    return sink.run("scored_prices", master.purchases, write_batch)
