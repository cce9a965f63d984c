"""Streaming ingestion of revenue workbooks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.operators.cleaning import (
    clean_revenue,
    drop_missing_keys,
    has_integer_ids,
    has_required_keys,
)
from sheetmart.plans.ingest import (
    LAYOUTS,
    accepted,
    checked_sheets,
    refused_workbooks,
    typed_rows,
)
from sheetmart.schema import PRICE
from sheetmart.sources.warehouse import Transaction
from sheetmart.streaming.sink import StreamSink


def ingest_revenue_workbooks(sink: StreamSink, workbooks: DataFrame) -> DataFrame:
    """Append cleaned rows to `purchases` and one entry per file to `workbook_log`.

    Bad input does not fail the stream: invalid files are quarantined in `refused_workbooks`, and
    rows whose IDs are not 64-bit integers in `refused_rows`.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sheets = checked_sheets(batch_df).persist()
        try:
            revenue = typed_rows(accepted(sheets, "revenue"), LAYOUTS["revenue"].types)
            txn.append("workbook_log", _build_workbook_log(sheets, revenue))
            txn.append(
                "purchases", clean_revenue(revenue.filter(has_integer_ids(revenue)))
            )
            txn.append(
                "refused_rows",
                drop_missing_keys(revenue).filter(~has_integer_ids(revenue)),
            )
            txn.append("refused_workbooks", refused_workbooks(sheets))
            txn.wait()
        finally:
            sheets.unpersist()

    return sink.run(
        "workbook_log", workbooks.filter(F.col("kind") == "revenue"), write_batch
    )


def _build_workbook_log(sheets: DataFrame, revenue: DataFrame) -> DataFrame:
    totals = revenue.groupBy("workbook_id").agg(
        F.count("*").alias("rows_read"),
        F.count_if(has_required_keys(revenue)).alias("rows_kept"),
        F.sum(F.when(has_required_keys(revenue), F.col(PRICE))).alias("kept_pkr"),
    )
    statuses = sheets.filter(F.col("block_no") == 0).select("workbook_id", "status")
    return statuses.join(totals, "workbook_id", "left").fillna(0)
