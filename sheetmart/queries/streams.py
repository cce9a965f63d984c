"""Jobs that read the landed tables as streams and return the table they maintain.

Each job processes the files that have arrived since its last run with the same `output_dir`. If
`every` is set to a trigger interval, such as "5 minutes", it polls for new files until stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from sheetmart.plans.master import Master
from sheetmart.plans.pricing import load_or_train_forest
from sheetmart.sources.tables import read_sources, read_table, stream_table
from sheetmart.sources.warehouse import Warehouse
from sheetmart.streaming import dimensions, facts, totals, workbooks
from sheetmart.streaming.sink import StreamSink


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest revenue workbooks as they arrive, append their cleaned rows, and log each file."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    return workbooks.ingest_revenue_workbooks(
        sink, stream_table(spark, data_dir, "workbooks")
    )


def stream_fact_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Clean incoming revenue rows, enrich them with profiles and append them to the fact table."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    return facts.append_facts(sink, *_read_streaming_sources(spark, data_dir))


def stream_price_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Record each incoming price's residual against the saved forest, training one if needed."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    forest = load_or_train_forest(sink.warehouse, Master.read(spark, data_dir))
    return facts.score_prices(sink, *_read_streaming_sources(spark, data_dir), forest)


def stream_dim_user(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert into the user dimension as purchases and profiles arrive in any order."""
    streams = [
        stream_table(spark, data_dir, name)
        for name in ("revenue_rows", "user_profiles")
    ]
    return dimensions.upsert_users(
        StreamSink(Warehouse(spark, output_dir), every), *streams
    )


def stream_dim_product(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert into the product dimension as revenue rows arrive out of source order."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    return dimensions.upsert_products(
        sink, stream_table(spark, data_dir, "revenue_rows")
    )


def stream_revenue_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest version of each edited row, handling duplicate and out-of-order updates."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    return dimensions.upsert_edited_rows(
        sink, stream_table(spark, data_dir, "revenue_updates")
    )


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily totals per product category, counting late purchases by their event date."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    return totals.update_daily_revenue(sink, *_read_streaming_sources(spark, data_dir))


def stream_price_histogram(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the price histogram, rebinning when a new minimum or maximum price arrives."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    return totals.update_price_histogram(
        sink, *_read_streaming_sources(spark, data_dir)
    )


def stream_users_by_age_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain user counts per age group as profile updates move users between groups."""
    sink = StreamSink(Warehouse(spark, output_dir), every)
    edits = stream_table(spark, data_dir, "profile_updates")
    return totals.update_age_groups(sink, edits, *read_sources(spark, data_dir))


def _read_streaming_sources(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the revenue rows as a stream and the profiles as a static table."""
    revenue = stream_table(spark, data_dir, "revenue_rows")
    return revenue, read_table(spark, data_dir, "user_profiles")
