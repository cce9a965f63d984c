"""Statistical tests of whether a token was sampled uniformly from its encoding's alphabet.

All tests are native Spark expressions. A small p-value indicates that the token is not random.
"""

import math
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase

# Alphabets used to encode keys, smallest first. None is letters-only, so an ordinary word is always
# tested against an alphabet with digits, which the word lacks.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "base64url": _ALPHANUMERIC + "-_",
}
P_VALUE_FIELDS = ("p_symbols", "p_classes", "p_runs", "p_serial")

# Bucket p-values on a logarithmic grid so they can be ranked without a global sort of the tokens.
GRID_STEPS_PER_DECADE = 50
_MIN_P_VALUE = 1e-30


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding that contains all of the token's characters, or null.

    A token without digits gives no evidence of a single-case encoding, so it is classified as
    base62 or larger.
    """
    has_digit = token.rlike("[0-9]")
    matches = [
        F.when(
            (F.translate(token, alphabet, "") == "")
            & (has_digit | (len(alphabet) >= 62)),
            name,
        )
        for name, alphabet in ENCODINGS.items()
    ]
    return F.coalesce(*matches)


def encoding_alphabet(encoding: Column) -> Column:
    """Return the characters of an encoding, ordered by value."""
    return F.create_map(*[F.lit(part) for item in ENCODINGS.items() for part in item])[
        encoding
    ]


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a struct of `P_VALUE_FIELDS` for a token of at least two characters."""
    values = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
    )
    # Bind the values to a lambda variable via a one-element array so Spark evaluates them only once.
    return F.transform(
        F.array(values), lambda x: _compute_p_values(token, alphabet, x)
    )[0]


def simes_p_value(p_values: Column) -> Column:
    """Combine the p-values using Simes' method, which allows for positively correlated tests."""
    sorted_p_values = F.sort_array(
        F.array(*[p_values[field] for field in P_VALUE_FIELDS])
    )
    return F.array_min(
        F.transform(sorted_p_values, lambda p, i: p * len(P_VALUE_FIELDS) / (i + 1))
    )


def quantize_p_value(p_value: Column) -> Column:
    """Return the p-value's bucket, as the number of logarithmic grid steps below 1."""
    return F.floor(
        -F.log10(F.greatest(p_value, F.lit(_MIN_P_VALUE))) * GRID_STEPS_PER_DECADE
    )


def compute_fdr_cutoffs(tokens: DataFrame, strata: list[str], rate: float) -> DataFrame:
    """Return the lowest significant `step` per stratum using the Benjamini-Hochberg procedure.

    Token counts are pre-aggregated by step before the shuffle. Strata with no discoveries are
    omitted.
    """
    window = Window.partitionBy(*strata)
    cumulative_share = F.sum("count").over(window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(window)
    step_counts = (
        tokens.groupBy(*strata, "step").count().withColumn("share", cumulative_share)
    )
    p_value = F.pow(10.0, -F.col("step") / GRID_STEPS_PER_DECADE)
    significant = step_counts.filter(p_value <= rate * F.col("share"))
    return significant.groupBy(*strata).agg(F.min("step").alias("cutoff"))


def _compute_p_values(token: Column, alphabet: Column, values: Column) -> Column:
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")
    p_values = [
        _symbol_uniformity_test(token, alphabet, length, alphabet_size),
        _class_uniformity_test(token, alphabet, length, alphabet_size),
        _runs_test(values, length, alphabet_size),
        _serial_correlation_test(values, length, alphabet_size),
    ]
    return F.struct(
        *[p_value.alias(name) for name, p_value in zip(P_VALUE_FIELDS, p_values)]
    )


def _symbol_uniformity_test(
    token: Column, alphabet: Column, length: Column, alphabet_size: Column
) -> Column:
    """Run a chi-squared test on symbol frequencies to detect repeated and unused symbols."""
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: length - F.length(F.replace(token, symbol)),
    )
    sum_of_squares = F.aggregate(
        counts, F.lit(0.0), lambda acc, count: acc + count * count
    )
    return _chi_squared_tail(
        sum_of_squares * alphabet_size / length - length, alphabet_size - 1
    )


def _class_uniformity_test(
    token: Column, alphabet: Column, length: Column, alphabet_size: Column
) -> Column:
    """Run a chi-squared test on digit, uppercase and other counts; has power on short tokens too."""
    statistic, num_classes = F.lit(0.0), F.lit(0)
    for exclude_pattern in ("[^0-9]", "[^A-Z]", "[0-9A-Z]"):
        expected = (
            F.length(F.regexp_replace(alphabet, exclude_pattern, ""))
            * length
            / alphabet_size
        )
        observed = F.length(F.regexp_replace(token, exclude_pattern, ""))
        statistic += F.coalesce(
            F.try_divide(F.pow(observed - expected, 2), expected), F.lit(0.0)
        )
        num_classes += (expected > 0).cast("int")
    return _chi_squared_tail(statistic, F.greatest(num_classes - 1, F.lit(1)))


def _runs_test(values: Column, length: Column, alphabet_size: Column) -> Column:
    """Test runs above and below the alphabet midpoint; a symbol starts one with probability 1/2."""
    transitions = _sum_adjacent_pairs(
        values, lambda a, b: (a < alphabet_size / 2) != (b < alphabet_size / 2)
    )
    return 2 * _normal_tail(F.abs(2 * transitions - (length - 1)) / F.sqrt(length - 1))


def _serial_correlation_test(
    values: Column, length: Column, alphabet_size: Column
) -> Column:
    """Test the lag-1 autocorrelation of the values, using the alphabet's mean and variance."""
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(F.abs(sum_of_products) / variance / F.sqrt(length - 1))


def _sum_adjacent_pairs(
    values: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    num_pairs = F.size(values) - 1
    terms = F.zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), pair_fn
    )
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x.cast("double"))


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail.

    The relative error is within 0.3% (Borjesson and Sundberg, 1979).
    """

    def upper_tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_prob = F.least(
            density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51)), F.lit(0.5)
        )
        return F.when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return F.transform(F.array(z_score), upper_tail)[0]
