"""Detect credentials in text with regex patterns and randomness tests, in pure Spark SQL.

Every long token is treated as a candidate key unless the tests reject it as non-random. The false
discovery rate (FDR) of those rejections is controlled across the corpus, stratified by encoding and
length class, because the tests have far less power on short tokens than on long ones.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetmart.llm import randomness
from sheetmart.llm.documents import select_texts
from sheetmart.sources.scratch import materialize


class SecretPattern(NamedTuple):
    """A regex whose capture `group` holds the secret and must extend to the end of the match.

    Secrets shorter than `min_length` are dropped.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 0


# Tokens too short to encode this many bits are not treated as keys, however random they look.
MIN_KEY_BITS = 80
MIN_KEY_LENGTH = math.ceil(
    MIN_KEY_BITS / math.log2(max(map(len, randomness.ENCODINGS.values())))
)
RANDOM_KIND = "random"
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}+"),
    SecretPattern(RANDOM_KIND, f"[A-Za-z0-9+/_-]{{{MIN_KEY_LENGTH},}}+"),
)
# No encoding uses both `+/` and `_-`. Tokens that do are split on all four symbols and on each pair.
_SUBTOKEN_PATTERNS = [
    SecretPattern(RANDOM_KIND, f"[A-Za-z0-9{symbols}]{{{MIN_KEY_LENGTH},}}+")
    for symbols in ("", "+/", "_-")
]
FALSE_DISCOVERY_RATE = 0.01
_STRATA_COLUMNS = ["encoding", "length_class"]


def find_secrets(
    docs: DataFrame, fdr: float = FALSE_DISCOVERY_RATE, whole_matches: bool = False
) -> DataFrame:
    """Return `secrets` per `doc_id`: structs of `kind`, `start` and `end`, by start and kind.

    Offsets are zero-based code points with an exclusive end. Matches of known patterns are always
    kept. Among tokens rejected as non-random, the expected fraction that are actually random is at
    most about `fdr`. Overlapping random tokens are merged into one secret. Null or empty texts have
    no secrets, and duplicate rows produce one output row. An assignment's span covers only its
    value, as suits `redact_secrets`; with `whole_matches` it starts at the variable name.
    """
    candidates = materialize(find_candidates(docs, whole_matches))
    tested = candidates.filter(F.col("step").isNotNull())
    # Safe to broadcast: at most one cutoff per stratum (9 encodings x 62 length classes).
    cutoffs = F.broadcast(randomness.compute_fdr_cutoffs(tested, _STRATA_COLUMNS, fdr))
    is_rejected = F.coalesce(F.col("step") >= F.col("cutoff"), F.lit(False))
    secret_end = F.when(F.col("eligible") & ~is_rejected, F.col("end")).alias("end")
    spans = candidates.join(cutoffs, _STRATA_COLUMNS, "left").select(
        "doc_id", "pattern", "start", secret_end
    )
    secret = F.when(F.col("end").isNotNull(), F.struct("start", "pattern", "end"))
    kinds = F.lit([pattern.kind for pattern in PATTERNS])
    secrets = F.transform(
        F.sort_array(F.collect_set(secret)),
        lambda s: F.named_struct(
            F.lit("kind"),
            kinds[s.pattern],
            F.lit("start"),
            s.start,
            F.lit("end"),
            s.end,
        ),
    )
    return (
        _merge_overlapping_spans(spans).groupBy("doc_id").agg(secrets.alias("secrets"))
    )


def find_candidates(docs: DataFrame, whole_matches: bool = False) -> DataFrame:
    """Return the span and test result of each match, or a placeholder row if a document has none.

    Tokens that fit no encoding are split into subtokens and tested separately, one row each. The
    matched text never leaves the task that read it.
    """
    matches = [
        _find_matches(F.col("text"), *indexed_pattern, whole_matches)
        for indexed_pattern in enumerate(PATTERNS)
    ]
    df = select_texts(docs).select("doc_id", F.inline_outer(F.concat(*matches)))
    is_token = F.col("pattern") == [pattern.kind for pattern in PATTERNS].index(
        RANDOM_KIND
    )
    df = _explode_subtokens(df, is_token)
    # The first split already yields every alphanumeric subtoken; avoid testing those again.
    is_first_occurrence = (F.col("cut") <= 1) | F.col("secret").rlike("[+/_-]")
    df = df.withColumns(
        {
            "length": F.length("secret"),
            "encoding": F.when(
                is_token & is_first_occurrence,
                randomness.infer_encoding(F.col("secret")),
            ),
        }
    ).withColumn("alphabet", randomness.encoding_alphabet(F.col("encoding")))
    has_min_bits = F.col("length") * F.log2(F.length("alphabet")) >= MIN_KEY_BITS
    tests = F.when(
        has_min_bits,
        randomness.run_randomness_tests(F.col("secret"), F.col("alphabet")),
    )
    has_min_length = (
        F.col("length") >= F.lit([p.min_length for p in PATTERNS])[F.col("pattern")]
    )
    position_cols = "place", "advance", "cut", "piece_place", "piece_advance"
    df = df.withColumn("tests", tests).select(
        *("doc_id", "pattern", *position_cols, "length", "encoding"),
        F.floor(2 * F.log2("length")).alias("length_class"),
        F.when(
            has_min_bits,
            randomness.quantize_p_value(randomness.simes_p_value(F.col("tests"))),
        ).alias("step"),
        F.when(is_token, has_min_bits).otherwise(has_min_length).alias("eligible"),
    )
    match_window = Window.partitionBy("doc_id", "pattern").orderBy("place")
    subtoken_window = Window.partitionBy("doc_id", "pattern", "place", "cut").orderBy(
        "piece_place"
    )
    is_unsplit = F.col("cut") == 0
    match_end = F.sum(F.when(is_unsplit, F.col("advance"))).over(match_window)
    match_length = F.last(F.when(is_unsplit, F.col("length")), ignorenulls=True).over(
        match_window
    )
    end = match_end - match_length + F.sum("piece_advance").over(subtoken_window)
    deduplicated = df.distinct().withColumns(
        {"start": end - F.col("length"), "end": end}
    )
    return deduplicated.drop(*position_cols, "length")


def redact_secrets(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """Replace each secret, or each group of overlapping secrets, with `mask`."""

    def redact_next(acc: Column, secret: Column) -> Column:
        gap = F.substring(text, acc.end + 1, secret.start - acc.end)
        segment = F.when(secret.start >= acc.end, F.concat(gap, F.lit(mask))).otherwise(
            ""
        )
        end = F.greatest(acc.end, secret.end)
        return F.struct(F.concat(acc.text, segment).alias("text"), end.alias("end"))

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        secrets,
        initial,
        redact_next,
        lambda acc: F.concat(acc.text, F.substr(text, acc.end + 1)),
    )


def _explode_subtokens(df: DataFrame, is_token: Column) -> DataFrame:
    """Emit each secret unsplit (`cut` 0), plus the subtokens of tokens that fit no encoding."""
    secret = F.col("secret")
    zero_fields = F.lit(0).alias("pattern"), F.lit(0).alias("place")
    unsplit = F.array(F.struct(*zero_fields, F.length(secret).alias("advance"), secret))
    splits = [
        _find_matches(secret, *indexed_pattern)
        for indexed_pattern in enumerate(_SUBTOKEN_PATTERNS, 1)
    ]
    is_mixed = is_token & secret.rlike("[+/]") & secret.rlike("[_-]")
    subtokens = F.inline(
        F.when(is_mixed, F.concat(unsplit, *splits)).otherwise(unsplit)
    )
    df = df.select("*", subtokens.alias("cut", "piece_place", "piece_advance", "piece"))
    return df.drop("secret").withColumnRenamed("piece", "secret")


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans per document and pattern. A null `end` means the row has no span."""
    span_window = Window.partitionBy("doc_id", "pattern").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = F.col("end").isNotNull() & (
        F.col("start") >= F.coalesce(prev_max_end, F.lit(0))
    )
    spans = spans.repartition("doc_id").withColumn(
        "opening", F.when(is_group_start, F.col("start"))
    )
    spans = spans.withColumn("start", F.max("opening").over(span_window))
    return spans.groupBy("doc_id", "pattern", "start").agg(F.max("end").alias("end"))


def _find_matches(
    text: Column, pattern_id: int, pattern: SecretPattern, whole_matches: bool = False
) -> Column:
    """Return a pattern's matches in order, each with its end offset relative to the previous end.

    With `whole_matches`, a secret that meets `min_length` on its own is expanded to the full match.
    """
    regex, group = pattern.regex, pattern.group

    def build_match_struct(gap_and_match: Column, index: Column) -> Column:
        secret = F.regexp_extract(gap_and_match[1], regex, group)
        if whole_matches and group:
            secret = F.when(
                F.length(secret) >= pattern.min_length, gap_and_match[1]
            ).otherwise(secret)
        return F.struct(
            F.lit(pattern_id).alias("pattern"),
            index.alias("place"),
            (F.length(gap_and_match[0]) + F.length(gap_and_match[1])).alias("advance"),
            secret.alias("secret"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, regex), 1, F.size(matches))
        )
        pairs = F.zip_with(
            F.coalesce(gaps, matches), matches, lambda gap, match: F.array(gap, match)
        )
        return F.transform(pairs, build_match_struct)

    return F.transform(
        F.array(F.regexp_extract_all(text, F.lit(regex), 0)), locate_matches
    )[0]
