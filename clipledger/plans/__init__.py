"""Predefined queries. Each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.

Queries that can be expressed in SQL have a DuckDB reference query, named ``<QUERY>_SQL``, that tests compare against.
"""

from clipledger.plans.audits import (
    late_report_label_changes,
    offline_value_audit,
    online_file_audit,
    repeated_receipts,
)
from clipledger.plans.coupons import (
    approx_heavy_coupons,
    coupon_time_distribution_total,
    coupon_usage_top10,
    top_coupons_per_merchant,
)
from clipledger.plans.customers import (
    approx_channel_overlap,
    redemption_by_online_habit,
    redemption_by_prior_purchases,
    repeat_purchase_rates,
    user_channel_consumption,
)
from clipledger.plans.features import (
    approx_baseline_auc,
    baseline_roc_curve,
    feature_auc,
    feature_drift,
    feature_summary,
    feature_vectors,
    hash_collision_profile,
    hashed_id_buckets,
    receipt_history_features,
    scoring_features,
    scoring_id_coverage,
    train_validation_split,
    training_features,
)
from clipledger.plans.merchants import (
    approx_merchant_reach,
    merchant_consumption_head10,
    merchant_daily_trend,
    merchant_discount_cost,
    merchant_monthly_consumption,
    merchant_positive_ratio_ranking,
    merchant_positive_ratio_top10,
    merchant_segments,
    merchant_time_distribution,
    monthly_top_merchants,
)
from clipledger.plans.models import (
    coupon_holdout_auc,
    coupon_top_users,
    id_feature_ablation,
    merchant_expected_redemptions,
    model_gain_deciles,
    model_id_effects,
    monthly_backtest,
    numeric_model_weights,
    penalty_search,
    redemption_model_weights,
    redemption_validation_auc,
    tree_model_holdout_scores,
)
from clipledger.plans.publishing import (
    coupon_time_counts_refresh,
    offline_csv_export,
    offline_typed_table,
    receipt_late_upsert,
    summary_report_lines,
)
from clipledger.plans.redemption import (
    approx_delay_quantiles,
    coupon_distance_auc,
    coupon_redemption_outcomes,
    open_coupons_by_day,
    receipt_cohort_curves,
    redemption_by_discount,
    redemption_delay_distribution,
    redemption_rate_cube,
)

__all__ = [
    "approx_baseline_auc",
    "approx_channel_overlap",
    "approx_delay_quantiles",
    "approx_heavy_coupons",
    "approx_merchant_reach",
    "baseline_roc_curve",
    "coupon_distance_auc",
    "coupon_holdout_auc",
    "coupon_redemption_outcomes",
    "coupon_time_counts_refresh",
    "coupon_time_distribution_total",
    "coupon_top_users",
    "coupon_usage_top10",
    "feature_auc",
    "feature_drift",
    "feature_summary",
    "feature_vectors",
    "hash_collision_profile",
    "hashed_id_buckets",
    "id_feature_ablation",
    "late_report_label_changes",
    "merchant_consumption_head10",
    "merchant_daily_trend",
    "merchant_discount_cost",
    "merchant_expected_redemptions",
    "merchant_monthly_consumption",
    "merchant_positive_ratio_ranking",
    "merchant_positive_ratio_top10",
    "merchant_segments",
    "merchant_time_distribution",
    "model_gain_deciles",
    "model_id_effects",
    "monthly_backtest",
    "monthly_top_merchants",
    "numeric_model_weights",
    "offline_csv_export",
    "offline_typed_table",
    "offline_value_audit",
    "online_file_audit",
    "open_coupons_by_day",
    "penalty_search",
    "receipt_cohort_curves",
    "receipt_history_features",
    "receipt_late_upsert",
    "redemption_by_discount",
    "redemption_by_online_habit",
    "redemption_by_prior_purchases",
    "redemption_delay_distribution",
    "redemption_model_weights",
    "redemption_rate_cube",
    "redemption_validation_auc",
    "repeat_purchase_rates",
    "repeated_receipts",
    "scoring_features",
    "scoring_id_coverage",
    "summary_report_lines",
    "top_coupons_per_merchant",
    "train_validation_split",
    "training_features",
    "tree_model_holdout_scores",
    "user_channel_consumption",
]
