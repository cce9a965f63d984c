"""Row-level diff between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_TYPES = ("inserted", "updated", "deleted")


def diff_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Return the rows whose `columns` differ, with the change type in `change`.

    Inserted and updated rows contain their new values; deleted rows contain their old values.
    """
    old, new = F.col("_old"), F.col("_new")
    joined_df = before_df.select(*keys, F.struct(*columns).alias("_old")).join(
        after_df.select(*keys, F.struct(*columns).alias("_new")), list(keys), "full"
    )
    change = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    diff_df = joined_df.filter(~old.eqNullSafe(new))
    diff_df = diff_df.select(
        change.alias("change"), *keys, F.coalesce(new, old).alias("_row")
    )
    return diff_df.select("change", *keys, "_row.*")
