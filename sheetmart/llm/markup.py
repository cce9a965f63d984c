"""Extract language signals from web pages: visible text, declared language and URL components."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_TEXT_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*+>|&#?\w++;"
)
_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
# Matches the TLD, including a generic second-level domain under a country code (e.g. co.uk).
_SUFFIX_PATTERN = r"((?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and entities from the HTML."""
    return F.regexp_replace(html, _NON_TEXT_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the lowercase language code from the `html` element or a `meta` tag, or null."""
    matches = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANGUAGE_PATTERNS
    ]
    return F.lower(F.coalesce(*matches))


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL, or an empty string if it has none."""
    return F.lower(F.regexp_extract(url, _HOST_PATTERN, 1))


def extract_suffix(host: Column) -> Column:
    """Return the host's suffix, such as `de` or `co.uk`, or an empty string if it has no dot."""
    return F.regexp_extract(host, rf"\.{_SUFFIX_PATTERN}", 1)


def extract_domain(host: Column) -> Column:
    """Return the registered domain (one label plus the suffix), or the host if it has no dot."""
    domain = F.regexp_extract(host, rf"(?:^|\.)([^.]*+\.{_SUFFIX_PATTERN})", 1)
    return F.coalesce(F.nullif(domain, F.lit("")), host)
