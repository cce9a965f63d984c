"""Normalize chat records in any supported layout to canonical turns.

A record's *fingerprint* is a hash of its nested field paths, such as `messages[].content`. The
fingerprint selects a declarative `ChatLayout`, which defines how to extract the turns.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sheetmart.llm.batches import Batches, slice_by_text_bytes


@dataclass(frozen=True)
class TurnRule:
    """A rule that extracts one turn per value at the path `each` (by default, the whole record).

    The text is the non-empty values at the relative `texts` paths, joined by blank lines. The role
    is either fixed or read from `role_path`. An `optional` rule skips turns that have no text.
    """

    texts: tuple[str, ...]
    role: str = ""
    role_path: str = ""
    each: str = ""
    optional: bool = False


@dataclass(frozen=True)
class ChatLayout:
    """Turn extraction rules for records that contain all `required` paths."""

    name: str
    required: tuple[str, ...]
    rules: tuple[TurnRule, ...]


_SYSTEM_RULE = TurnRule(("system", "system_prompt"), "system", optional=True)


def _message_list_layout(
    name: str, field: str, role_path: str, *text_paths: str
) -> ChatLayout:
    rule = TurnRule(text_paths, role_path=role_path, each=f"{field}[]")
    return ChatLayout(name, (f"{field}[].{role_path}",), (_SYSTEM_RULE, rule))


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_paths: tuple[str, ...]
) -> ChatLayout:
    rules = (
        _SYSTEM_RULE,
        TurnRule(prompt_paths, "user"),
        TurnRule(response_paths, "assistant", optional=True),
    )
    return ChatLayout(name, prompt_paths[:1], rules)


# Layouts of common public chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    _message_list_layout("messages", "messages", "role", "content", "content[].text"),
    _message_list_layout("speakers", "conversations", "from", "value"),
    _message_list_layout("parts", "contents", "role", "parts[].text"),
    _prompt_response_layout(
        "instruction", ("instruction", "input", "context"), ("output", "response")
    ),
    _prompt_response_layout("prompt", ("prompt",), ("completion", "response")),
    _prompt_response_layout("question", ("question",), ("answer", "response")),
    ChatLayout("turn", ("role",), (TurnRule(("text", "content"), role_path="role"),)),
)
# Mappings from role aliases to canonical roles, keyed by layout name.
ROLE_ALIASES = {
    "speakers": {"human": "user", "gpt": "assistant"},
    "parts": {"model": "assistant"},
}

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_SCHEMA = pa.schema(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)
_FINGERPRINT_CACHE_SIZE = 100_000


def to_canonical_turns(
    records: DataFrame, layouts: Sequence[ChatLayout] = LAYOUTS
) -> DataFrame:
    """Convert each row to `conv_id`, `position`, `fingerprint`, `layout` and `turns` (role, text).

    `records` has `conv_id`, the record's `position` in its conversation, and the `record` as a JSON
    string or a struct. Null struct fields are treated as absent, and a missing role or text becomes
    an empty string. Records that match no layout get null turns; null or malformed records also get
    a null fingerprint.
    """
    is_string = isinstance(records.select("record").schema[0].dataType, StringType)
    record_json = F.col("record") if is_string else F.to_json("record")
    json_df = records.select(
        "conv_id", F.col("position").cast("long"), record_json.alias("text")
    )
    schema = (
        f"conv_id {json_df.dtypes[0][1]}, position long, fingerprint string, layout string, "
        "turns array<struct<role: string, text: string>>"
    )
    return json_df.mapInArrow(partial(_convert_batches, layouts=layouts), schema)


def count_layouts(converted: DataFrame) -> DataFrame:
    """Count records per fingerprint. Fingerprints with a null `layout` still need a mapping."""
    aggregates = F.count("*").alias("records"), F.min("conv_id").alias(
        "example_conv_id"
    )
    return converted.groupBy("fingerprint", "layout").agg(*aggregates)


def field_paths(value: Any, path: str = "") -> set[str]:
    """Return the paths of all scalar and null values. Elements of a list share one path."""
    if isinstance(value, dict):
        children = [
            (item, f"{path}.{name}" if path else name) for name, item in value.items()
        ]
    elif isinstance(value, list):
        children = [(item, f"{path}[]") for item in value]
    else:
        return {path}
    return set().union(
        *[field_paths(item, child_path) for item, child_path in children]
    )


def _convert_batches(batches: Batches, layouts: Sequence[ChatLayout]) -> Batches:
    layout_cache: dict[str, ChatLayout | None] = {}

    def convert_record(text: str | None) -> dict:
        try:
            record = json.loads(text or "")
            paths = field_paths(record)
        except (ValueError, RecursionError):
            return {}
        fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in layout_cache:
            if len(layout_cache) == _FINGERPRINT_CACHE_SIZE:
                layout_cache.clear()
            matches = (
                layout for layout in layouts if paths.issuperset(layout.required)
            )
            layout_cache[fingerprint] = next(matches, None)
        if not (layout := layout_cache[fingerprint]):
            return {"fingerprint": fingerprint}
        return {
            "fingerprint": fingerprint,
            "layout": layout.name,
            "turns": _extract_turns(record, layout),
        }

    for batch in slice_by_text_bytes(batches):
        converted = pa.RecordBatch.from_pylist(
            list(map(convert_record, batch["text"].to_pylist())), _CONVERTED_SCHEMA
        )
        names = ["conv_id", "position", *converted.column_names]
        yield pa.record_batch(
            [batch["conv_id"], batch["position"], *converted.columns], names
        )


def _extract_turns(record: Any, layout: ChatLayout) -> list[tuple[str, str]]:
    turns = []
    role_aliases = ROLE_ALIASES.get(layout.name, {})
    for rule in layout.rules:
        for item in _values_at(record, rule.each):
            texts = [text for path in rule.texts for text in _texts_at(item, path)]
            role = rule.role or next(_texts_at(item, rule.role_path), "")
            if any(texts) or not rule.optional:
                turns.append(
                    (role_aliases.get(role, role), "\n\n".join(filter(None, texts)))
                )
    return turns


def _values_at(value: Any, path: str) -> list:
    values = [value]
    for segment in filter(None, path.split(".")):
        values = [
            item.get(segment.removesuffix("[]"))
            for item in values
            if isinstance(item, dict)
        ]
        if segment.endswith("[]"):
            values = [
                item for items in values if isinstance(items, list) for item in items
            ]
    return [item for item in values if item is not None]


def _texts_at(value: Any, path: str) -> Iterator[str]:
    for item in _values_at(value, path):
        if isinstance(item, str):
            # JSON strings may contain lone surrogates, which cannot be encoded as UTF-8.
            yield item.encode(errors="replace").decode()
        elif not isinstance(item, dict | list):
            yield json.dumps(item)
