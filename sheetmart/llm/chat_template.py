"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn is rendered as `<|im_start|>role`, a newline, its text, `<|im_end|>` and a newline. In roles
and texts, backslashes are doubled and a backslash is inserted into every `<|`, so content cannot be
mistaken for a special token and the escaping is fully reversible.
"""

import re
from collections.abc import Collection, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetmart.llm.batches import Batches

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLES = ("assistant",)
SECTION_RECORDS = 1024
PART_CHARS = 2**20
_ROWS_PER_BATCH = 256
_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_PARTS_SCHEMA = "section long, part int, text string, loss_spans array<struct<start: long, end: long>>"


def format_conversations(
    converted: DataFrame,
    loss_roles: Collection[str] = LOSS_ROLES,
    section_records: int = SECTION_RECORDS,
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Format canonical turns into rows of `conv_id`, `section`, `part`, `text` and `loss_spans`.

    A conversation usually yields one row. Longer ones are distributed across tasks in sections of
    `section_records` positions, and split at turn boundaries into parts of about `part_chars`.
    Concatenating the rows by section and part gives the full text. Spans are end-exclusive code
    point offsets into their row's text, and cover exactly the texts of the `loss_roles`.

    Records with a null position sort last, and ties are broken by `turns`. Duplicate records are
    each formatted, records with null turns are skipped, and all records with a null `conv_id` form
    one conversation.
    """
    records = converted.select(
        "conv_id", section_index(section_records), "position", "turns"
    )
    sorted_records = records.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("position"), "turns"
    )
    schema = StructType([records.schema["conv_id"], *StructType.fromDDL(_PARTS_SCHEMA)])
    render = partial(
        _format_batches,
        schema=to_arrow_schema(schema),
        loss_roles=loss_roles,
        part_chars=part_chars,
    )
    return sorted_records.mapInArrow(render, schema)


def section_index(section_records: int) -> Column:
    """Return a record's `section` within its conversation, derived from its `position`."""
    position = F.coalesce(F.col("position").cast("long"), F.lit(2**63 - 1))
    return F.call_function("div", position, F.lit(section_records)).alias("section")


def escape(text: str) -> str:
    """Escape backslashes and `<|` so that the text cannot contain a special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore an escaped text or role to its original value."""
    return re.sub(r"\\(.)", lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse formatted text into one (role, text) pair per turn."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, converting only a small slice to Python objects at a time."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(offset, _ROWS_PER_BATCH).to_pylist()


def _format_batches(
    batches: Batches, schema: pa.Schema, loss_roles: Collection[str], part_chars: int
) -> Batches:
    buffer, buffered_chars = [], 0
    for (conv_id, section), records in groupby(
        iter_rows(batches), itemgetter("conv_id", "section")
    ):
        turns = (turn for record in records for turn in record["turns"] or ())
        for part_index, part in enumerate(_render_parts(turns, loss_roles, part_chars)):
            buffer.append(
                {"conv_id": conv_id, "section": section, "part": part_index, **part}
            )
            buffered_chars += len(part["text"])
            if buffered_chars >= PART_CHARS:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_chars = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _render_parts(
    turns: Iterable[dict], loss_roles: Collection[str], limit: int
) -> Iterator[dict]:
    fragments, spans, length = [], [], 0
    for turn in turns:
        header = TURN_START + escape(turn["role"]).replace("\n", "\\n") + "\n"
        text = escape(turn["text"])
        start = length + len(header)
        if turn["role"] in loss_roles:
            spans.append((start, start + len(text)))
        fragments += header, text, TURN_END
        length = start + len(text) + len(TURN_END)
        if length >= limit:
            yield {"text": "".join(fragments), "loss_spans": spans}
            fragments, spans, length = [], [], 0
    if fragments:
        yield {"text": "".join(fragments), "loss_spans": spans}
