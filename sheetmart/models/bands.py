"""An exact, shallow regression tree that splits session duration into interpretable price bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmart.functions.metrics import squared
from sheetmart.schema import DURATION, PRICE
from sheetmart.sources.scratch import materialize

TREE_DEPTH = 4
# Splits tie if their residual squared errors match within this relative tolerance.
# Ties resolve to the lowest threshold.
TIE_TOLERANCE = 1e-12

# `pieces` has one row per overlap of a band and a range partition, so at most ranges + bands rows.
# The gain of a split is the reduction in its band's squared error.
BEST_SPLITS_SQL = """
WITH pieces AS (
    SELECT band_no, range_no,
        sum(sum(n)) OVER band AS band_n,
        sum(sum(total)) OVER band AS band_total,
        sum(sum(squares)) OVER band AS band_squares,
        min(min(low)) OVER band < max(max(high)) OVER band AS prices_differ,
        coalesce(sum(sum(n)) OVER earlier, 0) AS n_before,
        coalesce(sum(sum(total)) OVER earlier, 0) AS total_before,
        lead(min(duration)) OVER (PARTITION BY band_no ORDER BY range_no) AS next_duration
    FROM {points}
    GROUP BY band_no, range_no
    WINDOW band AS (PARTITION BY band_no),
        earlier AS (
            PARTITION BY band_no ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )
),
cuts AS (
    SELECT /*+ BROADCAST(pieces) */ band_no, range_no, band_n, band_total, band_squares,
        (duration + coalesce(lead(duration) OVER piece, next_duration)) / 2 AS cut,
        double(n_before + sum(n) OVER piece) AS left_n,
        total_before + sum(total) OVER piece AS left_total
    FROM {points} JOIN pieces USING (band_no, range_no)
    WHERE prices_differ
    WINDOW piece AS (PARTITION BY band_no, range_no ORDER BY duration)
),
gains AS (
    SELECT band_no, range_no, cut, band_squares - band_total * band_total / band_n AS error,
        pow(left_total - left_n * band_total / band_n, 2) * band_n / (left_n * (band_n - left_n))
            AS gain
    FROM cuts
    WHERE cut IS NOT NULL
),
-- Whatever ties with the best cut of its band also ties with the best of its own piece.
finalists AS (
    SELECT band_no, error, gain, min(cut) AS cut
    FROM (SELECT *, max(gain) OVER (PARTITION BY band_no, range_no) AS best FROM gains)
    WHERE best - gain <= :tolerance * abs(error - gain)
    GROUP BY band_no, range_no, error, gain
)
SELECT min(cut) AS cut
FROM (SELECT *, max(gain) OVER (PARTITION BY band_no) AS best FROM finalists)
WHERE best - gain <= :tolerance * abs(error - gain)
GROUP BY band_no
"""


def fit_price_bands(
    df: DataFrame, weight_col: str, max_depth: int = TREE_DEPTH
) -> DataFrame:
    """Fit price bands by least-squares splits up to `max_depth`, weighting rows by `weight_col`.

    Every midpoint between adjacent durations is a candidate split. Distinct durations are range
    partitioned and running sums are computed per partition, so no task has to process a whole band.
    """
    weight, price = F.col(weight_col), F.col(PRICE)
    stats_df = df.groupBy(F.col(DURATION).alias("duration")).agg(
        F.sum(weight).alias("n"),
        F.sum(weight * price).alias("total"),
        F.sum(weight * squared(price)).alias("squares"),
        F.min(price).alias("low"),
        F.max(price).alias("high"),
    )
    partitioned_df = stats_df.repartitionByRange("duration").withColumn(
        "range_no", F.spark_partition_id()
    )
    stats_df, cuts = materialize(partitioned_df), []
    for _ in range(max_depth):
        banded_df = _with_band_no(stats_df, cuts)
        splits_df = df.sparkSession.sql(
            BEST_SPLITS_SQL, {"tolerance": TIE_TOLERANCE}, points=banded_df
        )
        cuts = sorted(cuts + [row.cut for row in splits_df.collect()])

    boundaries = F.lit([None, *cuts, None]).cast("array<double>")
    by_band = _with_band_no(stats_df, cuts).groupBy("band_no")
    return by_band.agg(
        F.get(boundaries, F.col("band_no") - 1).alias("duration_from"),
        F.get(boundaries, "band_no").alias("duration_to"),
        F.sum("n").alias("row_count"),
        (F.sum("total") / F.sum("n")).alias("mean_price"),
    )


def _with_band_no(df: DataFrame, cuts: Sequence[float]) -> DataFrame:
    cuts_below = F.filter(
        F.lit(list(cuts)).cast("array<double>"), lambda cut: cut < F.col("duration")
    )
    return df.withColumn("band_no", F.size(cuts_below) + 1)
