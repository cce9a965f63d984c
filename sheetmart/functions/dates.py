"""Date expressions for `timestamp_ntz` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of(col_name: str) -> Column:
    """Return the date part of a timestamp."""
    return F.col(col_name).cast("date")


def month_start(col_name: str = "date") -> Column:
    """Return the first day of a timestamp's month, aliased as `month_start`."""
    return F.trunc(day_of(col_name), "month").alias("month_start")


def timestamp_sort_keys(col_name: str) -> list[Column]:
    """Return two integer sort keys for a timestamp: epoch day and microseconds since midnight."""
    since_midnight = F.col(col_name).cast("timestamp_ntz") - day_of(col_name).cast(
        "timestamp_ntz"
    )
    return [F.unix_date(day_of(col_name)), (since_midnight * 1_000_000).cast("long")]
