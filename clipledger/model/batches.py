"""A batch of scored receipts, packed and cached for the dozens of passes that training makes over it."""

from collections.abc import Callable, Iterator, Mapping
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clipledger.model.evidence import TermSums
from clipledger.model.features import NUMERIC_FEATURES
from clipledger.model.logistic import TERMS
from clipledger.model.vectors import FeatureEncoder
from clipledger.operators.skew import row_weight

Block = dict[str, np.ndarray]


class PackedBatch:
    """Materialized ``Belief.score`` rows packed into array blocks and cached on the executors until ``close``.

    Each pass aggregates the blocks per partition and combines the partial sums with ``treeReduce``.
    """

    def __init__(self, scored: DataFrame, encoding: FeatureEncoder):
        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {"block": [np.array(batch.columns, float).tobytes()]}
                )

        # Rows with a null id share an extra sentinel bucket whose weight is never updated.
        self._no_bucket = encoding.id_positions
        columns = {name: F.col(name) for name in NUMERIC_FEATURES} | {
            "intercept": F.lit(1)
        }
        columns |= {
            "id_effect": F.col("id_effect"),
            "label": F.col("label"),
            "copies": row_weight(scored),
        }
        columns |= {
            name: F.coalesce(f"{name}_bucket", F.lit(self._no_bucket))
            for name in encoding.id_columns
        }
        df = scored.select(*(value.alias(name) for name, value in columns.items()))
        self._names = list(columns)
        self._blocks = df.mapInArrow(pack, "block binary").rdd.persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def term_sums(self, term_weights: np.ndarray) -> TermSums:
        """Compute the loss, gradient and Hessian at ``term_weights``."""

        def add_block(acc: np.ndarray, block: Block) -> None:
            terms, label = block["terms"], block["label"]
            loss = np.logaddexp(0, block["margin"] * (1 - 2 * label)).sum()
            gradient = np.einsum("ir,r->i", terms, block["error"])
            hessian = np.einsum("ir,jr->ij", terms * block["variance"], terms)
            acc += np.concatenate(
                [[len(label), (label == 1).sum(), loss], gradient, hessian.ravel()]
            )

        num_terms = len(TERMS)
        totals = self._add_up(add_block, 3 + num_terms + num_terms**2, term_weights, {})
        (num_rows, positives, loss), gradient, hessian = np.split(
            totals, [3, 3 + num_terms]
        )
        return TermSums.of(
            int(num_rows),
            int(positives),
            float(loss),
            gradient,
            hessian.reshape(num_terms, num_terms),
        )

    def bucket_sums(
        self, id_column: str, term_weights: np.ndarray, deltas: Mapping[str, np.ndarray]
    ) -> np.ndarray:
        """Compute the gradient and Hessian diagonal per ``id_column`` bucket, after applying the weight ``deltas``."""
        num_buckets = self._no_bucket + 1

        def add_block(acc: np.ndarray, block: Block) -> None:
            buckets = block[id_column].astype(int)
            np.add.at(acc[:num_buckets], buckets, block["error"])
            np.add.at(acc[num_buckets:], buckets, block["variance"])

        return self._add_up(add_block, 2 * num_buckets, term_weights, deltas).reshape(
            2, num_buckets
        )[:, :-1]

    def _add_up(
        self,
        add_block: Callable[[np.ndarray, Block], None],
        size: int,
        term_weights: np.ndarray,
        deltas: Mapping[str, np.ndarray],
    ) -> np.ndarray:
        if not self._blocks.getNumPartitions():
            return np.zeros(size)
        names = self._names
        deltas_bc = self._blocks.context.broadcast(
            {name: np.append(delta, 0) for name, delta in deltas.items() if delta.any()}
        )

        def aggregate_partition(packed: Iterator[Row]) -> list[np.ndarray]:
            acc = np.zeros(size)
            with np.errstate(over="ignore", invalid="ignore"):
                for (buffer,) in packed:
                    values = np.frombuffer(buffer).reshape(len(names), -1)
                    block, terms = (
                        dict(zip(names, values, strict=True)),
                        values[: len(term_weights)],
                    )
                    effects = (
                        delta[block[name].astype(int)]
                        for name, delta in deltas_bc.value.items()
                    )
                    margin = sum(effects, block["id_effect"]) + np.einsum(
                        "i,ir->r", term_weights, terms
                    )
                    prob = np.nan_to_num(1 / (1 + np.exp(-margin)), nan=0.5)
                    error, variance = block["copies"] * [
                        prob - block["label"],
                        prob * (1 - prob),
                    ]
                    add_block(
                        acc,
                        block
                        | {
                            "terms": terms,
                            "margin": margin,
                            "error": error,
                            "variance": variance,
                        },
                    )
            return [acc]

        try:
            return self._blocks.mapPartitions(aggregate_partition).treeReduce(add)
        finally:
            deltas_bc.destroy()
