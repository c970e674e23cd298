"""Check that every job returns the expected number of rows when its input tables are empty."""

import pytest

from quayside.duckdb_sql import sql_files
from quayside.registry import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in sql_files()]

# Expected row counts when all input tables are empty. Jobs not listed here return no rows.
EMPTY_INPUT_ROW_COUNTS = {
    "accuracy": 1,
    "age_imputation_error": 2,
    "age_rate_histogram": 20,
    "approx_distinct_counts": 12,
    "approx_fare_quartiles": 3,
    "backward_feature_elimination": 6,
    "bucket_spine_join": 20,
    "calibration_histogram": 20,
    "catalog_table_workflow": 35,
    "confusion_metrics": 4,
    "cross_validated_accuracy": 20,
    "csv_to_model_accuracy": 4,
    "decision_tree_rules": 1,
    "describe_summary": 5,
    "fare_quartiles": 1,
    "feature_correlations": 28,
    "forest_feature_importance": 7,
    "full_range_histograms": 46,
    "holdout_accuracy": 1,
    "learning_curve": 4,
    "logistic_coefficients": 8,
    "model_agreement": 6,
    "model_comparison": 4,
    "null_counts": 1,
    "profile_report": 9,
    "rate_alone_vs_accompanied": 2,
    "reported_outcome_scorecard": 4,
    "retrain_with_reported_outcomes": 2,
    "row_count": 1,
    "stream_naive_bayes_fit": 14,
    "survival_independence_tests": 9,
    "survival_report": 22,
    "threshold_curve": 101,
    "tree_depth_search": 10,
    "uniqueness_report": 6,
}


@pytest.mark.parametrize("name", JOBS)
def test_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
