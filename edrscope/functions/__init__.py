"""Column expressions shared by the operators and reports."""

from edrscope.functions.content import (
    CONTENT_KEYWORDS,
    content_category,
    is_application,
    keyword_category,
)
from edrscope.functions.measures import (
    is_success,
    reply_class,
    share_pct,
    sum_or_null,
    tonnage,
)
from edrscope.functions.time import minute_start, utc_date, utc_hour, utc_minute
from edrscope.functions.url import domain_fallback, domain_name, url_parts

__all__ = [
    "CONTENT_KEYWORDS",
    "content_category",
    "domain_fallback",
    "domain_name",
    "is_application",
    "is_success",
    "keyword_category",
    "minute_start",
    "reply_class",
    "share_pct",
    "sum_or_null",
    "tonnage",
    "url_parts",
    "utc_date",
    "utc_hour",
    "utc_minute",
]
