"""Feature engineering, feature diagnostics and baseline queries for the redemption model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipledger.model import diagnostics, features
from clipledger.model.baseline import merchant_rate_scores
from clipledger.model.history import ENTITY_KEYS, with_history
from clipledger.model.splitting import assign_splits
from clipledger.model.vectors import FeatureEncoder, nonzero_entries, nonzero_positions
from clipledger.operators import roc
from clipledger.plans import sql
from clipledger.session import new_scratch_path, spread
from clipledger.sinks.outputs import write_table
from clipledger.sources import tables
from clipledger.sources.schemas import RECEIPT_KEY

_FEATURE_NAMES = ", ".join(features.NUMERIC_FEATURES)
_FEATURE_VALUES = f"""{sql.DISCOUNT_TERMS}, if(distance IS NULL, -1, {sql.parse_number("distance")}) AS distance_f,
    day(received_on)::DOUBLE AS recv_day, (dayofweek(received_on) + 1)::DOUBLE AS recv_dow"""


def training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the discount, distance and calendar features and the 15-day label for each training receipt."""
    return features.training_features(tables.offline_ledger(spark, data_dir))


TRAINING_FEATURES_SQL = f"""
    SELECT user_id, merchant_id, coupon_id, date_received, {_FEATURE_NAMES}, redeemed::DOUBLE AS label
    FROM (SELECT *, {_FEATURE_VALUES} FROM {sql.RECEIPTS} WHERE received_on < DATE '2016-07-01')"""


def scoring_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the same features as ``training_features`` for the unlabelled receipts to be scored."""
    return features.scoring_features(tables.offline_unlabelled(spark, data_dir))


SCORING_FEATURES_SQL = f"""
    SELECT user_id, merchant_id, coupon_id, date_received, {_FEATURE_NAMES}
    FROM (SELECT *, {sql.parse_date("date_received")} AS received_on, {_FEATURE_VALUES} FROM offline_unlabelled)
    WHERE coupon_id IS NOT NULL AND date_received IS NOT NULL"""


def receipt_history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write user, merchant and coupon redemption history features for every training and scoring receipt."""
    ledger_df = spread(tables.offline_ledger(spark, data_dir))
    history_df = with_history(
        features.training_features(ledger_df), scoring_features(spark, data_dir)
    )
    table_path = tables.get_table_path(
        output_dir or new_scratch_path(spark, "history"), "receipt_history_features"
    )
    return write_table(history_df, table_path).records


def _history_sql(subject: str) -> str:
    join_condition = " AND ".join(
        f"past.{column} = own.{column}" for column in ENTITY_KEYS[subject]
    )
    keys_not_null = " AND ".join(
        f"own.{column} IS NOT NULL" for column in (*ENTITY_KEYS[subject], "day")
    )
    return ", ".join(
        f"""CASE WHEN {keys_not_null} THEN (SELECT count(*) FROM dated AS past
                                    WHERE {join_condition} AND past.day + 16 <= own.day AND past.label {predicate})
            END AS {subject}_{metric}"""
        for metric, predicate in (("receipts", "IS NOT NULL"), ("redeemed", "= 1"))
    )


RECEIPT_HISTORY_FEATURES_SQL = f"""
    WITH dated AS (
        SELECT *, {sql.parse_date("date_received")} AS day
        FROM (SELECT 'training' AS data_set, * FROM ({TRAINING_FEATURES_SQL})
              UNION ALL SELECT 'scoring', *, NULL FROM ({SCORING_FEATURES_SQL})))
    SELECT data_set, user_id, merchant_id, coupon_id, date_received, label, {", ".join(map(_history_sql, ENTITY_KEYS))}
    FROM dated AS own"""


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the training receipts to a deterministic 80/20 train/validation split."""
    return assign_splits(training_features(spark, data_dir)).select(
        *RECEIPT_KEY, "label", "side"
    )


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse feature vector of each training receipt as its non-zero indices and values."""
    encoder = FeatureEncoder()
    vectors_df = encoder.with_vectors(
        features.training_features(spread(tables.offline_ledger(spark, data_dir)))
    )
    return vectors_df.select(
        *RECEIPT_KEY,
        "label",
        F.lit(encoder.size).alias("vector_size"),
        nonzero_positions("vector").alias("positions"),
        nonzero_entries("vector").alias("entries"),
    )


def hashed_id_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature index of every id in the training receipts, so that weights can be mapped back to ids."""
    return diagnostics.id_buckets(training_features(spark, data_dir))


def hash_collision_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count id hash collisions at several bucket counts, to check that the model's hash space is large enough."""
    return diagnostics.collision_profile(training_features(spark, data_dir))


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric feature in the training and scoring sets."""
    datasets = {
        "training": training_features(spark, data_dir),
        "scoring": scoring_features(spark, data_dir),
    }
    return diagnostics.feature_statistics(datasets)


FEATURE_SUMMARY_SQL = (
    f"WITH training AS ({TRAINING_FEATURES_SQL}), scoring AS ({SCORING_FEATURES_SQL}) "
    + (
        " UNION ALL ".join(
            f"""SELECT '{dataset}' AS data_set, '{name}' AS feature_name, count({name}) AS value_count,
                   count(*) - count({name}) AS null_count, avg({name}) AS mean_value, stddev_samp({name}) AS std_dev,
                   min({name}) AS min_value, max({name}) AS max_value
            FROM {dataset}"""
            for dataset in ("training", "scoring")
            for name in features.NUMERIC_FEATURES
        )
    )
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift from training to scoring, even when its mean is unchanged."""
    return diagnostics.feature_shift(
        training_features(spark, data_dir), scoring_features(spark, data_dir)
    )


FEATURE_DRIFT_SQL = f"""
    WITH receipts AS (
        SELECT {_FEATURE_NAMES}, true AS trains FROM ({TRAINING_FEATURES_SQL})
        UNION ALL SELECT {_FEATURE_NAMES}, false FROM ({SCORING_FEATURES_SQL})),
    shares AS (
        SELECT feature_name, count(*) FILTER (trains) AS seen,
               seen / (SELECT nullif(count(*), 0) FROM receipts WHERE trains) AS before,
               count(*) FILTER (NOT trains) / (SELECT nullif(count(*), 0) FROM receipts WHERE NOT trains) AS now
        FROM receipts UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({_FEATURE_NAMES}))
        GROUP BY feature_name, value)
    SELECT feature_name, sum(abs(now - before)) / 2 AS shifted_share, sum(now * (seen = 0)::INTEGER) AS unseen_share
    FROM shares GROUP BY feature_name"""


def scoring_id_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scoring receipts by whether their user, merchant and coupon ids appear in the training set."""
    return diagnostics.id_coverage(
        training_features(spark, data_dir), scoring_features(spark, data_dir)
    )


SCORING_ID_COVERAGE_SQL = f"""
    WITH training AS ({TRAINING_FEATURES_SQL})
    SELECT user_known, merchant_known, coupon_known, count(*) AS receipts,
           count(*) / sum(count(*)) OVER () AS receipt_share
    FROM (SELECT coalesce(user_id IN (SELECT user_id FROM training), false) AS user_known,
                 coalesce(merchant_id IN (SELECT merchant_id FROM training), false) AS merchant_known,
                 coalesce(coupon_id IN (SELECT coupon_id FROM training), false) AS coupon_known
          FROM ({SCORING_FEATURES_SQL}))
    GROUP BY user_known, merchant_known, coupon_known"""


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature as a predictor of redemption."""
    return diagnostics.single_feature_auc(training_features(spark, data_dir))


FEATURE_AUC_SQL = f"""
    WITH names AS (SELECT unnest({list(features.NUMERIC_FEATURES)}) AS feature_name),
    scored AS (
        SELECT feature_name, label = 1 AS redeemed, coalesce(value, if(feature_name = 'distance_f', -1, 0)) AS score
        FROM ({TRAINING_FEATURES_SQL}) UNPIVOT INCLUDE NULLS (value FOR feature_name IN ({_FEATURE_NAMES})))
    SELECT feature_name, coalesce(positives, 0) AS positives, coalesce(negatives, 0) AS negatives, auc
    FROM names LEFT JOIN ({sql.auc("scored", "feature_name")}) USING (feature_name)"""


def baseline_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for June's receipts, scored by each merchant's historical redemption rate."""
    return roc.roc_curve(merchant_rate_scores(training_features(spark, data_dir)))


BASELINE_ROC_CURVE_SQL = f"""
    WITH rates AS (
        SELECT merchant_id, count(*) FILTER (redeemed) / count(*) AS rate
        FROM {sql.RECEIPTS} WHERE received_on < DATE '2016-06-01' GROUP BY merchant_id),
    steps AS (
        SELECT coalesce(rate, 0) AS score, count(*) FILTER (redeemed) AS up, count(*) FILTER (NOT redeemed) AS across
        FROM {sql.RECEIPTS} LEFT JOIN rates USING (merchant_id)
        WHERE received_on BETWEEN DATE '2016-06-01' AND DATE '2016-06-30' GROUP BY 1),
    points AS (
        SELECT row_number() OVER down AS place, score, (sum(up) OVER down)::BIGINT AS true_positives,
               (sum(across) OVER down)::BIGINT AS false_positives, true_positives / nullif(sum(up) OVER (), 0) AS tpr,
               false_positives / nullif(sum(across) OVER (), 0) AS fpr
        FROM steps WINDOW down AS (ORDER BY score DESC))
    SELECT * EXCLUDE (slice), sum(slice) OVER (ORDER BY place) AS area_so_far
    FROM (SELECT *, (fpr - lag(fpr, 1, 0) OVER along) * (tpr + lag(tpr, 1, 0) OVER along) / 2 AS slice
          FROM points WINDOW along AS (ORDER BY place))"""


def approx_baseline_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the area under ``baseline_roc_curve`` from a histogram, to within 0.005."""
    return roc.binned_auc(merchant_rate_scores(training_features(spark, data_dir)))
