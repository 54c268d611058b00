"""DuckDB statements for the jobs whose result their input fully determines.

Each statement runs over views named after the stored tables
(``invoice_lines``, ``customer_snapshots``, ``value_scores``,
``segment_playbook``) and returns the same rows as the job of the same name.
"""

from clvkit.plans import lines_sql, reports_sql, scoring_sql, snapshots_sql

ORACLES = {
    "clean_invoice_lines": lines_sql.CLEAN_INVOICE_LINES,
    "cleaning_audit": lines_sql.CLEANING_AUDIT,
    "quarantine_invalid_lines": lines_sql.QUARANTINE_INVALID_LINES,
    "ingest_lines_incremental": lines_sql.INGESTED_LINES,
    "stream_cleaning_audit": lines_sql.CLEANING_AUDIT,
    "dataset_overview": lines_sql.DATASET_OVERVIEW,
    "build_customer_features": lines_sql.BUILD_CUSTOMER_FEATURES,
    "stream_customer_features": lines_sql.BUILD_CUSTOMER_FEATURES,
    "label_customers": lines_sql.LABEL_CUSTOMERS,
    "engineer_clv_features": lines_sql.ENGINEER_CLV_FEATURES,
    "customer_summary": lines_sql.CUSTOMER_SUMMARY,
    "metric_quartiles": lines_sql.METRIC_QUARTILES,
    "tier_share_from_lines": lines_sql.TIER_SHARE_FROM_LINES,
    "upsert_latest_snapshots": snapshots_sql.UPSERT_LATEST_SNAPSHOTS,
    "clv_label_snapshots": snapshots_sql.CLV_LABEL_SNAPSHOTS,
    "null_profile": snapshots_sql.NULL_PROFILE,
    "quality_checks": snapshots_sql.QUALITY_CHECKS,
    "describe_features": snapshots_sql.DESCRIBE_FEATURES,
    "standardize_features": snapshots_sql.STANDARDIZE_FEATURES,
    "feature_f_scores": snapshots_sql.FEATURE_F_SCORES,
    "regression_metrics_by_run": snapshots_sql.REGRESSION_METRICS_BY_RUN,
    "run_scores": scoring_sql.RUN_SCORES,
    "upsert_current_scores": scoring_sql.UPSERT_CURRENT_SCORES,
    "stream_current_scores": scoring_sql.UPSERT_CURRENT_SCORES,
    "prediction_summary": scoring_sql.PREDICTION_SUMMARY,
    "segment_thresholds": scoring_sql.SEGMENT_THRESHOLDS,
    "percentile_segments": scoring_sql.PERCENTILE_SEGMENTS,
    "segment_distribution": scoring_sql.SEGMENT_DISTRIBUTION,
    "segment_stats": scoring_sql.SEGMENT_STATS,
    "segment_value_share": scoring_sql.SEGMENT_VALUE_SHARE,
    "segment_profiles": scoring_sql.SEGMENT_PROFILES,
    "segment_strategies": scoring_sql.SEGMENT_STRATEGIES,
    "segment_summary": scoring_sql.SEGMENT_SUMMARY,
    "segment_box_stats": scoring_sql.SEGMENT_BOX_STATS,
    "segment_histogram_local": scoring_sql.SEGMENT_HISTOGRAM_LOCAL,
    "segment_histogram_shared": scoring_sql.SEGMENT_HISTOGRAM_SHARED,
    "tier_migration": scoring_sql.TIER_MIGRATION,
    "tier_revenue_from_lines": scoring_sql.TIER_REVENUE_FROM_LINES,
    "export_tier_report": scoring_sql.EXPORT_TIER_REPORT,
    "preview_customers": reports_sql.PREVIEW_CUSTOMERS,
    "revenue_subtotals": reports_sql.REVENUE_SUBTOTALS,
    "cohort_value": reports_sql.COHORT_VALUE,
    "trace_scores_to_features": reports_sql.TRACE_SCORES_TO_FEATURES,
    "net_customer_value": reports_sql.NET_CUSTOMER_VALUE,
    "related_products": reports_sql.RELATED_PRODUCTS,
    "stream_hourly_revenue": reports_sql.HOURLY_REVENUE,
    "stream_lapsed_customers": reports_sql.LAPSED_CUSTOMERS,
}
