"""Helpers for lists of column names. Unlike in Spark, comparisons are case-sensitive."""

from collections.abc import Sequence

SUFFIXES = ("_revenue", "_user")
REVENUE_KEY_HEADER = "User_ID"


def normalize_name(header: str) -> str:
    """Lowercase a header and replace spaces with underscores, without trimming whitespace."""
    return header.lower().replace(" ", "_")


def mask_duplicate_names(names: Sequence[str | None]) -> list[str | None]:
    """Replace duplicate names with None, keeping the first occurrence of each."""
    first_index = {name: i for i, name in reversed(list(enumerate(names)))}
    return [name if first_index[name] == i else None for i, name in enumerate(names)]


def suffix_overlapping_names(
    left: Sequence[str], right: Sequence[str], suffixes: Sequence[str] = SUFFIXES
) -> list[list[str]]:
    """Return the column names for both sides of a join, suffixing those that overlap."""
    overlap = set(left) & set(right)
    return [
        [name + suffix if name in overlap else name for name in names]
        for names, suffix in zip((left, right), suffixes)
    ]
