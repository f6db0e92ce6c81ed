"""Evaluate the redemption model on held-out receipts.

Examples are encoded and materialized once for all fits that can share them. Fits run concurrently as memory allows.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipledger.functions.samples import REDEMPTION_WINDOW_DAYS
from clipledger.model.features import HOLDOUT_START, is_redeemed, received_before
from clipledger.model.fitting import (
    fit,
    fit_examples,
    fit_without_ids,
    max_concurrent_fits,
    store_examples,
    store_in_small_partitions,
)
from clipledger.model.logistic import DEFAULT_SETTINGS, ModelSettings, RedemptionModel
from clipledger.model.splitting import count_by_split
from clipledger.operators.roc import exact_auc, score_counts
from clipledger.operators.skew import row_weight
from clipledger.session import run_concurrently, auto_shuffle_partitions
from clipledger.sources.schemas import ID_COLUMNS, RECEIPT_KEY

PENALTIES = ("0.001", "0.01", "0.1", "1")
BACKTEST_MONTHS = ("2016-03", "2016-04", "2016-05", "2016-06")
ID_VARIANTS = {
    "all": ("user_id", "merchant_id", "coupon_id"),
    "no_user": ("merchant_id", "coupon_id"),
    "no_merchant": ("user_id", "coupon_id"),
    "no_coupon": ("user_id", "merchant_id"),
    "no_ids": (),
}


def probability_counts(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute score counts from the ``probability`` and ``label`` columns."""
    return score_counts(scored, F.col("probability"), is_redeemed(), group_by)


def model_auc(scored: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and the exact ``auc`` from ``probability_counts``."""
    return exact_auc(probability_counts(scored, group_by), group_by)


def auc_per_coupon(scored: DataFrame) -> DataFrame:
    """Compute the ``auc`` for each coupon that has both positive and negative labels."""
    return model_auc(scored, ["coupon_id"]).filter(F.col("auc").isNotNull())


def split_examples(
    features: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize examples with their random split in ``side``. Duplicates in a split become one weighted example."""
    with auto_shuffle_partitions(features):
        return store_examples(count_by_split(features), settings.encoding, "side")


def validate(
    examples: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit on the train split of ``split_examples`` and report the train and validation AUC in one row."""
    is_validation = F.col("side") == "validation"
    model = fit_examples(examples.filter(~is_validation), settings)
    num_rows = F.col("positives") + F.col("negatives")
    counts = {
        "total_rows": num_rows,
        "positives": F.col("positives"),
        "validation_rows": F.when(is_validation, num_rows),
    }
    return model_auc(model.score_encoded(examples), ["side"]).agg(
        *(
            F.coalesce(F.sum(count), F.lit(0)).alias(name)
            for name, count in counts.items()
        ),
        F.max(F.when(~is_validation, F.col("auc"))).alias("train_auc"),
        F.max(F.when(is_validation, F.col("auc"))).alias("validation_auc"),
    )


def holdout_scores(
    features: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit on receipts before ``holdout_start`` and score those on or after it."""
    is_train = received_before(holdout_start)
    return fit(features.filter(is_train), settings).score(features.filter(~is_train))


def compare_penalties(
    features: DataFrame,
    penalties: Sequence[str] = PENALTIES,
    settings: ModelSettings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Compute the holdout AUC for each penalty. ``is_best`` marks the highest; ties go to the larger penalty."""
    examples = store_examples(features, settings.encoding, "date_received")
    is_train = received_before(holdout_start)

    def evaluate(penalty: str) -> DataFrame:
        model = fit_examples(
            examples.filter(is_train), replace(settings, penalty=float(penalty))
        )
        return _build_holdout_report(
            "penalty", penalty, model, model.score_encoded(examples.filter(~is_train))
        )

    results = _evaluate_cases(examples, evaluate, penalties)
    rank_window = Window.orderBy(
        F.desc_nulls_last("auc"), F.col("penalty").cast("double").desc()
    )
    return results.withColumn("is_best", F.row_number().over(rank_window) == 1)


def compare_id_features(
    features: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    holdout_start: date = HOLDOUT_START,
) -> DataFrame:
    """Run an ablation of the hashed id features, reporting the holdout AUC for each of the ``ID_VARIANTS``.

    Ids are hashed and materialized once. Each variant builds its vectors on read from the buckets of its id columns.
    """
    hashed = replace(settings.encoding, id_columns=ID_COLUMNS).with_buckets(features)
    hashed = hashed.withColumn("copies", row_weight(features))
    is_train = received_before(holdout_start)
    train, holdout = (
        store_in_small_partitions(hashed.filter(cond).drop(*RECEIPT_KEY))
        for cond in (is_train, ~is_train)
    )

    def evaluate(variant: str) -> DataFrame:
        encoding = replace(settings.encoding, id_columns=ID_VARIANTS[variant])
        if encoding.id_columns:
            model = fit_examples(
                encoding.vectors_from_buckets(train),
                replace(settings, encoding=encoding),
            )
            scored = model.score_encoded(encoding.vectors_from_buckets(holdout))
        else:
            model = fit_without_ids(train, settings.penalty)
            scored = model.score(holdout)
        return _build_holdout_report("variant_name", variant, model, scored)

    return _evaluate_cases(train, evaluate, ID_VARIANTS)


def backtest(
    features: DataFrame,
    months: Sequence[str] = BACKTEST_MONTHS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Evaluate each month (``yyyy-MM``), training on receipts whose redemption window closed before it began."""
    examples = store_examples(features, settings.encoding, "date_received")

    def evaluate(month: str) -> DataFrame:
        is_train = received_before(
            date.fromisoformat(f"{month}-01") - timedelta(days=REDEMPTION_WINDOW_DAYS)
        )
        model = fit_examples(examples.filter(is_train), settings)
        scored = model.score_encoded(
            examples.filter(F.col("date_received").startswith(month.replace("-", "")))
        )
        counts = probability_counts(scored)
        num_rows = F.col("positives") + F.col("negatives")
        mean = counts.agg(
            F.try_divide(F.sum(F.col("score") * num_rows), F.sum(num_rows))
        ).scalar()
        has_both_labels = F.lit(model.saw_both_labels)
        return exact_auc(counts).select(
            F.lit(month).alias("test_month"),
            F.lit(model.rows).cast("long").alias("fit_rows"),
            num_rows.alias("holdout_rows"),
            F.col("positives").alias("redeemed"),
            F.when(has_both_labels, F.col("auc")).alias("auc"),
            F.when(has_both_labels, mean).alias("mean_probability"),
        )

    return _evaluate_cases(examples, evaluate, months)


def _evaluate_cases(
    examples: DataFrame, evaluate: Callable[[str], DataFrame], cases: Iterable[str]
) -> DataFrame:
    actions = (partial(evaluate, case) for case in cases)
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            examples.sparkSession, *actions, at_once=max_concurrent_fits(examples)
        ),
    )


def _build_holdout_report(
    case_column: str, case_name: str, model: RedemptionModel, scored: DataFrame
) -> DataFrame:
    return model_auc(scored).select(
        F.lit(case_name).alias(case_column),
        F.lit(model.rows).cast("long").alias("fit_rows"),
        (F.col("positives") + F.col("negatives")).alias("holdout_rows"),
        "auc",
    )
