"""Reusable table operators: rows, joins, aggregates, ranks and top-k."""

from paddock.operators.rows import (
    select_columns, distinct_rows, normalize_nan, drop_missing, fill_missing,
    complete_batches, union_batches,
)
from paddock.operators.joins import (
    join_using, enrich, join_at_offset, join_latest, left_lookup, outer_merge,
    keep_frequent_keys,
)
from paddock.operators.aggregates import (
    describe, group_stats, value_counts, null_profile, count_when,
    sequence_string, last_non_null, extreme_row, pivot_wide, collapse_tail,
    agree, compare_columns, resample_mean, row_loss,
)
from paddock.operators.windows import (
    latest_row, first_row, rank_with_ties, share_within, gap_to_best,
    endpoint_change,
)
from paddock.operators.ordering import top_k_rows, top_k_groups, numbered

__all__ = [
    "select_columns", "distinct_rows", "normalize_nan", "drop_missing",
    "fill_missing", "complete_batches", "union_batches", "join_using",
    "enrich", "join_at_offset", "join_latest", "left_lookup", "outer_merge",
    "keep_frequent_keys", "describe", "group_stats", "value_counts",
    "null_profile", "count_when", "sequence_string", "last_non_null",
    "extreme_row", "pivot_wide", "collapse_tail", "agree", "compare_columns",
    "resample_mean", "row_loss", "latest_row", "first_row",
    "rank_with_ties", "share_within", "gap_to_best", "endpoint_change",
    "top_k_rows", "top_k_groups", "numbered",
]
