"""Size estimates for deciding whether a DataFrame can be broadcast."""

from pyspark.sql import DataFrame

from sheetmart.sources.scratch import materialize


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's estimate from file sizes and column pruning. It ignores filter selectivity."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are known to be within `spark.sql.autoBroadcastJoinThreshold`."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def measured(rows: DataFrame) -> DataFrame:
    """Return the DataFrame with a reliable size estimate, in a form that is cheap to re-read.

    An aggregate of a large table is often tiny, but is estimated to be as large as its source.
    Materializing it gives accurate statistics. Broadcast-sized input is returned unchanged.
    """
    return rows if fits_broadcast(rows) else materialize(rows)
