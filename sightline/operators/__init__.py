"""Generic DataFrame operators; column names come from the caller."""

from sightline.operators.counts import count_by, hot_keys, key_shares, salted_count
from sightline.operators.dedup import deal_by_key, keep_first
from sightline.operators.joins import (
    JOIN_STRATEGIES,
    distinct_keys,
    drop_listed,
    enrich,
    fits_broadcast,
    keep_listed,
    one_row_per_key,
)
from sightline.operators.ranking import flatten_ranked, ordered_preview, top_n_lists, top_n_rows

__all__ = [
    "JOIN_STRATEGIES",
    "count_by",
    "deal_by_key",
    "distinct_keys",
    "drop_listed",
    "enrich",
    "fits_broadcast",
    "flatten_ranked",
    "hot_keys",
    "keep_first",
    "keep_listed",
    "key_shares",
    "one_row_per_key",
    "ordered_preview",
    "salted_count",
    "top_n_lists",
    "top_n_rows",
]
