"""Compare running sums and lag/lead with pandas, in a single window and across range partitions."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from sheetmart.operators.sequences import with_window_columns


@pytest.mark.parametrize("by", [[], ["group"]])
def test_running_sums_and_lag_lead_match_pandas_across_long_null_gaps(
    spark, any_size, by
):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"place": range(900), "amount": rng.integers(-5, 9, 900)})
    pdf["group"] = rng.choice([1, 1, 1, 1, 2, 3], 900)
    pdf["mark"] = pdf.place.where(rng.random(900) < 0.008)
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf.sample(frac=1), preserve_index=False)
    )
    actual = (
        with_window_columns(df, by, ["place"], ["amount"], ["mark"])
        .toArrow()
        .sort_by("place")
    )
    group_keys = pdf.group * len(by)
    pdf["amount_so_far"] = pdf.amount.groupby(group_keys).cumsum()
    pdf["previous_mark"] = (
        pdf.mark.groupby(group_keys).shift().groupby(group_keys).ffill()
    )
    pdf["next_mark"] = (
        pdf.mark.groupby(group_keys).shift(-1).groupby(group_keys).bfill()
    )
    pd.testing.assert_frame_equal(actual.to_pandas(), pdf)
