"""Incremental training of the redemption model from a stream of labelled receipts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clipledger import files
from clipledger.model.evaluation import model_auc
from clipledger.model.evidence import log_loss
from clipledger.model.features import training_features
from clipledger.model.incremental import Belief
from clipledger.model.logistic import DEFAULT_SETTINGS, RedemptionModel
from clipledger.session import materialize, run_concurrently
from clipledger.sources.schemas import RECEIPT_KEY
from clipledger.streaming import writers

CURVE_SCHEMA = (
    "receipts bigint, redeemed bigint, auc double, log_loss double, converged boolean"
)


class ModelUpdates:
    """Updates and saves a redemption model after every batch, and records its learning curve.

    Each batch is scored before it is used for training, so if receipts arrive in date order the curve is a
    walk-forward validation. Training always starts from the previous batch's model, which makes replays idempotent.
    The first batch uses ``initial_model`` and its training evidence as the prior, or starts from scratch. ``memory``
    is the fraction of prior evidence retained per batch: 1 retains all of it, and lower values let the model adapt
    to concept drift.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        initial_model: RedemptionModel | None = None,
        memory: float = 1,
    ):
        if not 0 <= memory <= 1:
            raise ValueError(f"memory is a share between 0 and 1, not {memory}")
        self.spark = spark
        self.folder = folder
        self._memory = memory
        self._first = Belief.around(
            initial_model or RedemptionModel.constant(DEFAULT_SETTINGS)
        )
        self._latest: tuple[int, Belief] = (-1, self._first)
        self._curve = writers.BatchTable(spark, folder, "curve", CURVE_SCHEMA)

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume training on a stream of in-store rows."""
        writer = training_features(stream_df, cutoff=None).writeStream.foreachBatch(
            self._learn
        )
        return writers.start(self.spark, writer, self.folder, every)

    def model(self) -> RedemptionModel:
        """Return the model as of the last completed batch."""
        for name in reversed(
            files.list_names(self.spark, files.join_path(self.folder, "models"))
        ):
            if RedemptionModel.is_saved(self.spark, self._model_dir(int(name))):
                return RedemptionModel.load(self.spark, self._model_dir(int(name)))
        return self._first.model

    def read(self) -> DataFrame:
        """Return the learning curve: metrics and convergence status for each batch that contained receipts."""
        curve_df = self._curve.read().filter(F.col("receipts") > 0)
        return curve_df.select(
            F.col("batch_id").alias("batch_no"),
            "receipts",
            "redeemed",
            "auc",
            "log_loss",
            "converged",
        )

    def _learn(self, features_df: DataFrame, batch_id: int) -> None:
        prior = self._belief_after(batch_id - 1)
        scored_df = materialize(prior.score(features_df).drop(*RECEIPT_KEY))
        metrics_df = model_auc(scored_df).select(
            (F.col("positives") + F.col("negatives")).alias("receipts"),
            F.col("positives").alias("redeemed"),
            "auc",
            scored_df.agg(F.avg(log_loss(prior.model.term_weights)))
            .scalar()
            .alias("log_loss"),
        )
        curve_point_df, posterior = run_concurrently(
            self.spark,
            lambda: materialize(metrics_df),
            lambda: prior.faded(self._memory).learn(scored_df),
        )
        self._curve.write(
            curve_point_df.withColumn("converged", F.lit(posterior.converged)), batch_id
        )
        posterior.model.save(self.spark, self._model_dir(batch_id))
        self._latest = batch_id, posterior

    def _belief_after(self, batch_id: int) -> Belief:
        """Return the posterior after ``batch_id``. The saved model is loaded only after a restart or a replay."""
        if batch_id == self._latest[0]:
            return self._latest[1]
        if batch_id < 0:
            return self._first
        return Belief.around(
            RedemptionModel.load(self.spark, self._model_dir(batch_id))
        )

    def _model_dir(self, batch_id: int) -> str:
        return files.join_path(self.folder, "models", f"{batch_id:012d}")
