"""Measures: success flag, byte totals and rounded percentage shares."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UP = "transaction_uplink_bytes"
DOWN = "transaction_downlink_bytes"
REPLY_CODE = "http_reply_code"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_success(code: Column | str = REPLY_CODE) -> Column:
    """HTTP 2xx: 200 to 299 inclusive; null is not a success."""
    c = _col(code)
    return (c >= 200) & (c <= 299)


def reply_class(code: Column | str = REPLY_CODE) -> Column:
    """``success``, ``redirect``, ``client_error``, ``server_error`` or ``other`` (null included)."""
    c = _col(code)
    return (
        F.when(c.between(200, 299), "success")
        .when(c.between(300, 399), "redirect")
        .when(c.between(400, 499), "client_error")
        .when(c.between(500, 599), "server_error")
        .otherwise("other")
    )


def tonnage(up: Column | str = UP, down: Column | str = DOWN) -> Column:
    """Aggregate: ``sum(up) + sum(down)``.

    Each sum skips nulls and is null when all its values are, so the total is null when either
    direction is entirely unknown for the group. This is deliberately not ``sum(up + down)``.
    """
    return F.sum(_col(up)) + F.sum(_col(down))


def sum_or_null(c: Column | str) -> Column:
    """Aggregate: sum of the non-null values, null when there are none."""
    return F.sum(_col(c))


def share_pct(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` as a double, rounded half to even at 2 decimals.

    Null when either side is null or the total is 0. ``bround`` rounds the shortest decimal text
    of the double, so 0.125 becomes 0.12 and 0.375 becomes 0.38.
    """
    return F.bround(F.try_divide(_col(part).cast("double"), _col(total)) * F.lit(100.0), 2)
