"""Streaming inference on incoming receipts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clipledger.files import join_path
from clipledger.model.logistic import RedemptionModel
from clipledger.streaming.writers import start_append_stream, read_appended_rows

PREDICTION_SCHEMA = (
    "user_id string, coupon_id string, date_received string, probability double"
)


class ReceiptScoring:
    """Writes a predictions table using a single model saved alongside the stream's checkpoint."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self,
        stream_df: DataFrame,
        model_factory: Callable[[], RedemptionModel],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start or resume scoring. Only the first run calls ``model_factory``; restarts load the saved model."""
        model_dir = join_path(self.folder, "model")
        if not RedemptionModel.is_saved(self.spark, model_dir):
            model_factory().save(self.spark, model_dir)
        predictions_df = (
            RedemptionModel.load(self.spark, model_dir)
            .predict(stream_df)
            .drop("merchant_id")
        )
        return start_append_stream(predictions_df, self.folder, "predictions", every)

    def read(self) -> DataFrame:
        """Return the predictions written so far."""
        return read_appended_rows(
            self.spark, self.folder, "predictions", PREDICTION_SCHEMA
        )
