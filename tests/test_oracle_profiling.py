"""Profiling and placement jobs against their reference SQL at sf0.01."""

import pytest

from clickflow.plans import placements, profiling
from compare import assert_same_rows, duck

CASES = [
    (profiling.run_label_counts, profiling.LABEL_COUNTS_SQL),
    (profiling.run_numeric_fill_plan, profiling.NUMERIC_FILL_PLAN_SQL),
    (profiling.run_column_modes, profiling.COLUMN_MODES_SQL),
    (profiling.run_null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.run_null_triage, profiling.NULL_TRIAGE_SQL),
    (profiling.run_quartile_fences, profiling.QUARTILE_FENCES_SQL),
    (profiling.run_histogram, profiling.HISTOGRAM_SQL),
    (profiling.run_correlation_matrix, profiling.CORRELATION_MATRIX_SQL),
    (profiling.run_top_categories, profiling.TOP_CATEGORIES_SQL),
    (profiling.run_merge_shard_stats, profiling.MERGE_SHARD_STATS_SQL),
    (profiling.run_late_arrival_audit, profiling.LATE_ARRIVAL_AUDIT_SQL),
    (profiling.run_click_rate_by_token, profiling.CLICK_RATE_BY_TOKEN_SQL),
    (profiling.run_pair_click_rates, profiling.PAIR_CLICK_RATES_SQL),
    (profiling.run_shard_file_inventory, profiling.SHARD_FILE_INVENTORY_SQL),
    (placements.run_placement_rate_audit, placements.PLACEMENT_RATE_AUDIT_SQL),
    (placements.run_channel_click_rates, placements.CHANNEL_CLICK_RATES_SQL),
    (placements.run_placement_category_rates, placements.PLACEMENT_CATEGORY_RATES_SQL),
    (placements.run_placement_history_rates, placements.PLACEMENT_HISTORY_RATES_SQL),
    (placements.run_placement_profile, placements.PLACEMENT_PROFILE_SQL),
    (profiling.run_feature_drift, profiling.FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)
