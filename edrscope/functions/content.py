"""Content-type classification.

A value that begins with ``application/`` is classified by the first keyword it contains, in a
fixed priority order; any other value is classified by its media type, the text before the first
``/``. Matching is case-sensitive and nothing is trimmed, so ``Application/json`` is classified
as ``Application`` and ``' text/html'`` as ``' text'``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

APPLICATION_PREFIX = "application/"

# Keyword rule for application content types: (keyword, category) in priority order. The first
# keyword contained in the value decides, so "application/octet-streamapplication/json" is json.
CONTENT_KEYWORDS: tuple[tuple[str, str], ...] = (
    ("javascript", "javascript"),
    ("json", "json"),
    ("xml", "xml"),
    ("woff", "woff font"),
    ("protobuf", "protobuffer"),
    ("octet", "binary stream"),
    ("zip", "zip"),
    ("encoded", "encoded url"),
)

# The categories the keyword rule can produce.
KNOWN_CATEGORIES: tuple[str, ...] = tuple(category for _, category in CONTENT_KEYWORDS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_application(content_type: Column | str) -> Column:
    """True when the value begins with exactly ``application/``; null stays null."""
    return _col(content_type).startswith(APPLICATION_PREFIX)


def keyword_category(content_type: Column | str) -> Column:
    """Category of the first keyword the value contains, or ``''`` if it contains none."""
    c = _col(content_type)
    expr = None
    for keyword, category in CONTENT_KEYWORDS:
        cond = c.contains(keyword)
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(""))


def media_type(content_type: Column | str) -> Column:
    """Text before the first ``/``, or the whole value when it has no ``/``."""
    return F.substring_index(_col(content_type), "/", 1)


def content_category(content_type: Column | str, lookup: Column | None = None) -> Column:
    """Content category of a raw ``Content-Type`` header value; never null.

    ``lookup`` replaces the keyword rule for application types, e.g. the category column of a
    dictionary joined on the exact value; a missing lookup value gives ``''``.
    """
    c = _col(content_type)
    application = keyword_category(c) if lookup is None else F.coalesce(lookup, F.lit(""))
    return (
        F.when(c.isNull(), F.lit(""))
        .when(is_application(c), application)
        .otherwise(media_type(c))
    )
