"""Select the receipts for training and scoring, and derive their numeric features."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipledger.functions.discounts import with_discount_terms
from clipledger.functions.parsing import is_finite, parse_day, parse_number
from clipledger.operators.events import filter_not_null, receipts
from clipledger.operators.skew import count_copies
from clipledger.sources.schemas import RECEIPT_KEY

# Receipts on or after TRAINING_CUTOFF are the ones to predict. Models are compared on those from HOLDOUT_START on.
TRAINING_CUTOFF = date(2016, 7, 1)
HOLDOUT_START = date(2016, 6, 1)

# The numeric features, in the order they appear after the hashed ids in the feature vector.
NUMERIC_FEATURES = (
    "discount_rate_f",
    "is_manjian",
    "manjian_threshold",
    "manjian_reduction",
    "distance_f",
    "recv_day",
    "recv_dow",
)
UNKNOWN_DISTANCE = -1.0


def training_features(
    ledger: DataFrame, cutoff: date | None = TRAINING_CUTOFF
) -> DataFrame:
    """Return the key, numeric features and ``label`` of receipts before ``cutoff``, or of all receipts if None."""
    df = receipts(ledger if cutoff is None else ledger.filter(received_before(cutoff)))
    return _with_features(df).select(
        *RECEIPT_KEY, *NUMERIC_FEATURES, F.col("redeemed").cast("double").alias("label")
    )


def scoring_features(df: DataFrame) -> DataFrame:
    """Return the key and numeric features of rows with a coupon and a receipt date, for batch or streaming input.

    Rows with an invalid date are kept with null calendar features. The purchase date is neither required nor read.
    """
    dated = filter_not_null(df, "coupon_id", "date_received").withColumn(
        "received_on", parse_day(F.col("date_received"))
    )
    return _with_features(dated).select(*RECEIPT_KEY, *NUMERIC_FEATURES)


def received_before(cutoff: date) -> Column:
    """Return whether a valid receipt date precedes ``cutoff``. Such dates sort as strings, allowing filter pushdown."""
    return F.col("date_received") < cutoff.isoformat().replace("-", "")


def is_redeemed() -> Column:
    """Return whether the row's ``label`` is the positive class."""
    return F.col("label") == 1


def fill_feature_defaults(features: DataFrame) -> DataFrame:
    """Replace null or non-finite feature values with 0, or with ``UNKNOWN_DISTANCE`` for ``distance_f``."""
    defaults = dict.fromkeys(NUMERIC_FEATURES, 0.0) | {"distance_f": UNKNOWN_DISTANCE}
    return features.withColumns(
        {
            name: F.when(is_finite(F.col(name)), F.col(name)).otherwise(default)
            for name, default in defaults.items()
        }
    )


def count_feature_combinations(features: DataFrame) -> DataFrame:
    """Fill defaults, then count each distinct combination of numeric features and label as ``copies``.

    For any computation that ignores ids, these weighted rows are exactly equivalent to the receipts and far fewer.
    """
    return count_copies(
        fill_feature_defaults(features).select(*NUMERIC_FEATURES, "label")
    )


def _with_features(df: DataFrame) -> DataFrame:
    distance = F.col("distance")
    return with_discount_terms(df).withColumns(
        {
            "distance_f": F.nvl2(
                distance, parse_number(distance), F.lit(UNKNOWN_DISTANCE)
            ),
            "recv_day": F.dayofmonth("received_on").cast("double"),
            "recv_dow": F.dayofweek("received_on").cast("double"),
        }
    )
