"""``DataFrame -> DataFrame`` operators; compose them with ``df.transform``."""

from edrscope.operators.aggregate import traffic_totals
from edrscope.operators.enrich import (
    build_content_dictionary,
    with_application_flag,
    with_content_category,
    with_content_category_exact,
    with_domain,
    with_domain_fallback,
    with_gateway,
    with_url_parts,
)
from edrscope.operators.filters import non_empty, not_null, successful
from edrscope.operators.joins import join_dimension
from edrscope.operators.ranking import leaderboard, rank_in_group, top_k_per_group
from edrscope.operators.shares import share_of_total

__all__ = [
    "build_content_dictionary",
    "join_dimension",
    "leaderboard",
    "non_empty",
    "not_null",
    "rank_in_group",
    "share_of_total",
    "successful",
    "top_k_per_group",
    "traffic_totals",
    "with_application_flag",
    "with_content_category",
    "with_content_category_exact",
    "with_domain",
    "with_domain_fallback",
    "with_gateway",
    "with_url_parts",
]
