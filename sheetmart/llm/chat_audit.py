"""Digests of formatted conversations, used to verify that formatting is lossless."""

import hashlib
from collections.abc import Iterable
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmart.llm.batches import Batches
from sheetmart.llm.chat_layouts import to_canonical_turns
from sheetmart.llm.chat_template import (
    SECTION_RECORDS,
    format_conversations,
    parse_turns,
    iter_rows,
    section_index,
    unescape,
)
from sheetmart.operators.joins import skew_aware_join
from sheetmart.sources.scratch import materialize

_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 10_000


def compute_round_trip_digests(
    records: DataFrame, section_records: int = SECTION_RECORDS
) -> DataFrame:
    """Convert and format chat records, then digest the result as in `digest_conversations`.

    Nearly all conversations have a single section. These are digested by the task that formats
    them, so their text is shuffled once. Only multi-section conversations need a second shuffle.
    """

    def format_records(df: DataFrame) -> DataFrame:
        return format_conversations(
            to_canonical_turns(df), section_records=section_records
        )

    records = records.select("conv_id", "position", "record")
    sections = records.select("conv_id", section_index(section_records)).groupBy(
        "conv_id"
    )
    is_split = (F.min("section") < F.max("section")).alias("is_split")
    split_ids = materialize(sections.agg(is_split).where("is_split"))
    if split_ids.isEmpty():
        return _digest_within_partitions(format_records(records))
    flagged = skew_aware_join(
        records, split_ids, "conv_id", left_id="position", nulls_match=True
    )
    unsplit_digests = _digest_within_partitions(
        format_records(flagged.where("is_split IS NULL"))
    )
    return unsplit_digests.union(
        digest_conversations(format_records(flagged.where("is_split")))
    )


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Return one digest row per conversation, using only its formatted text and loss spans.

    `turns_sha256` hashes the role and text of every turn, each followed by a newline. `loss_chars`
    and `loss_sha256` cover the unescaped text under the loss mask. Hashing is order-dependent, so
    the parts of a conversation are sorted and streamed through the hash one at a time.
    """
    partitioned = formatted.repartition("conv_id")
    return _digest_within_partitions(
        partitioned.sortWithinPartitions("conv_id", "section", "part")
    )


def _digest_within_partitions(formatted: DataFrame) -> DataFrame:
    """Digest conversations whose parts are already contiguous and ordered within a partition."""
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def digest_batches(batches: Batches) -> Batches:
        conversations = groupby(iter_rows(batches), itemgetter("conv_id"))
        rows = (
            {"conv_id": conv_id, **_compute_digests(parts)}
            for conv_id, parts in conversations
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return formatted.mapInArrow(digest_batches, schema)


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return counts | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
