"""URL helpers.

The "domain" of a record is not a parsed host name: it is the third piece of the URL split at
every ``/``. That keeps case, port, user info and a query that directly follows the host, and it
turns ``a.example/p/q`` into ``q``. Reports group by this text exactly, so it is reproduced here
with built-in string functions rather than ``parse_url``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def domain_name(url: Column | str) -> Column:
    """Third ``/``-separated piece of ``url``; ``''`` when there is none or the URL is null."""
    return F.coalesce(F.split_part(_col(url), F.lit("/"), F.lit(3)), F.lit(""))


def url_parts(url: Column | str) -> Column:
    """``url`` split at every ``/``, keeping empty pieces at the start, middle and end."""
    return F.split(_col(url), "/", -1)


def domain_fallback(url: Column | str) -> Column:
    """Third piece when the URL has more than two pieces, otherwise the first.

    Handles bare host names (``a.example`` or ``a.example/p``). A null URL stays null.
    """
    parts = url_parts(url)
    return F.when(F.size(parts) > 2, F.get(parts, 2)).otherwise(F.get(parts, 0))


def site(url: Column | str) -> Column:
    """Lower-case host of ``url`` without scheme, user info, port and path; null when there is none."""
    after_scheme = F.regexp_replace(_col(url), "^(?i)(https?:)?//", "")
    authority = F.regexp_extract(after_scheme, "^[^/?#]*", 0)
    host = F.substring_index(F.substring_index(authority, "@", -1), ":", 1)
    return F.nullif(F.lower(host), F.lit(""))
