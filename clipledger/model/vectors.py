"""Build feature vectors: user, merchant and coupon ids hashed into buckets, followed by the numeric features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clipledger.model.features import NUMERIC_FEATURES, fill_feature_defaults
from clipledger.sources.schemas import HEADER_NAMES, ID_COLUMNS

HASH_BUCKETS = 262_144

# With fewer buckets MLlib would store some vectors densely.
MIN_BUCKETS = 16


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes receipts as feature vectors, hashing ``id_columns`` into a shared set of ``buckets``.

    Each id adds 1 to the bucket of the string ``<header name>=<id>``, e.g. ``User_id=17``. The encoder is
    stateless, so the vector size is independent of id cardinality and unseen ids need no special handling.
    """

    id_columns: tuple[str, ...] = ID_COLUMNS
    buckets: int = HASH_BUCKETS

    def __post_init__(self) -> None:
        if self.buckets < MIN_BUCKETS:
            raise ValueError(
                f"ids need at least {MIN_BUCKETS} buckets, not {self.buckets}"
            )

    @property
    def id_positions(self) -> int:
        """The number of leading vector positions reserved for hashed ids."""
        return self.buckets if self.id_columns else 0

    @property
    def size(self) -> int:
        """The length of the feature vector."""
        return self.id_positions + len(NUMERIC_FEATURES)

    def encode(self, features: DataFrame) -> DataFrame:
        """Fill missing numeric features with defaults, and add ``hashed_ids`` if any id columns are configured."""
        df = fill_feature_defaults(features)
        return (
            self._hash(df, {column: F.col(column) for column in self.id_columns})
            if self.id_columns
            else df
        )

    def with_vectors(self, features: DataFrame) -> DataFrame:
        """Add the assembled feature ``vector`` to each row."""
        df = self.encode(features)
        input_cols = list(NUMERIC_FEATURES)
        if self.id_columns:
            # Declare a size of 1: VectorAssembler names every position in the metadata, and those megabytes of names
            # would be serialized with each task of each iteration. It copies all values regardless of declared size.
            df = _with_vector_size_metadata(df, "hashed_ids", 1)
            input_cols = ["hashed_ids", *input_cols]
        assembled = VectorAssembler(inputCols=input_cols, outputCol="vector").transform(
            df
        )
        return _with_vector_size_metadata(
            assembled.drop("hashed_ids"), "vector", self.size
        )

    def with_buckets(self, features: DataFrame) -> DataFrame:
        """Fill missing numeric features with defaults, and add each id's hash bucket as ``<id column>_bucket``.

        A ``FeatureHasher`` call costs far more than the hash itself, so all ids are hashed in one call. They are
        repeated 1, 2 and 4 times, which makes each bucket's value a bitmask of the ids that hashed to it.
        """
        df = fill_feature_defaults(features)
        bitmasks = {column: 2**i for i, column in enumerate(self.id_columns)}
        if not bitmasks:
            return df
        positions = nonzero_positions("hashed_ids")
        entries = nonzero_entries("hashed_ids")

        def find_bucket(bit: int) -> Column:
            matches = (
                F.get(entries, slot).cast("int").bitwiseAND(bit) > 0
                for slot in range(len(bitmasks))
            )
            return F.coalesce(
                *(
                    F.when(is_match, F.get(positions, slot))
                    for slot, is_match in enumerate(matches)
                )
            )

        hashed = self._hash(
            df, {column: F.col(column) for column in bitmasks}, times=bitmasks
        )
        return hashed.withColumns(
            {f"{column}_bucket": find_bucket(bit) for column, bit in bitmasks.items()}
        ).drop("hashed_ids")

    def vectors_from_buckets(self, df: DataFrame) -> DataFrame:
        """Add the same ``vector`` as ``with_vectors`` to the output of ``with_buckets``, without rehashing ids."""
        num_ids = len(self.id_columns)
        numeric_offset = self.id_positions
        size = self.size
        fields = list(to_arrow_type(VectorUDT()))

        def assemble(*columns: pa.Array) -> pa.Array:
            num_rows = len(columns[0])
            positions = np.tile(
                np.arange(numeric_offset - num_ids, size, dtype=np.int32), (num_rows, 1)
            )
            for slot, buckets in enumerate(columns[:num_ids]):
                positions[:, slot] = buckets.fill_null(-1)
            positions[:, :num_ids].sort()
            entries = np.column_stack([positions[:, :num_ids] >= 0, *columns[num_ids:]])
            # On a hash collision, accumulate the counts in the bucket's last slot.
            for slot in range(1, num_ids):
                carry = entries[:, slot - 1] * (
                    positions[:, slot - 1] == positions[:, slot]
                )
                entries[:, slot] += carry
                entries[:, slot - 1] -= carry
            is_nonzero = entries != 0
            offsets = pa.array(
                np.append(0, is_nonzero.sum(axis=1).cumsum()), pa.int32()
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values[is_nonzero])
                for values in (positions, entries)
            ]
            arrays = [
                pa.array(np.zeros(num_rows, np.int8)),
                pa.array(np.full(num_rows, size, np.int32)),
                *list_arrays,
            ]
            typed_arrays = [
                array.cast(field.type)
                for array, field in zip(arrays, fields, strict=True)
            ]
            return pa.StructArray.from_arrays(typed_arrays, fields=fields)

        input_cols = [
            *(f"{column}_bucket" for column in self.id_columns),
            *NUMERIC_FEATURES,
        ]
        return _with_vector_size_metadata(
            df.withColumn("vector", F.arrow_udf(assemble, VectorUDT())(*input_cols)),
            "vector",
            size,
        )

    def numeric_features(self, vector_col: str) -> dict[str, Column]:
        """Return expressions that extract each numeric feature from a sparse or dense feature vector."""
        positions = nonzero_positions(vector_col)

        def get_entry(position: int) -> Column:
            slot = F.coalesce(
                F.array_position(positions, position).cast("int") - 1, F.lit(position)
            )
            return F.coalesce(F.get(nonzero_entries(vector_col), slot), F.lit(0.0))

        return {
            name: get_entry(position)
            for position, name in enumerate(NUMERIC_FEATURES, self.id_positions)
        }

    def with_bucket(
        self,
        df: DataFrame,
        id_column: Column,
        id_value: Column,
        output_col: str = "bucket",
    ) -> DataFrame:
        """Add the hash bucket of ``id_value`` for the column named by ``id_column``. Null ids get a null bucket."""
        id_exprs = {
            column: F.when(id_column == column, id_value) for column in self.id_columns
        }
        return (
            self._hash(df, id_exprs)
            .withColumn(output_col, F.get(nonzero_positions("hashed_ids"), 0))
            .drop("hashed_ids")
        )

    def _hash(
        self,
        df: DataFrame,
        id_exprs: dict[str, Column],
        times: dict[str, int] | None = None,
    ) -> DataFrame:
        """Add ``hashed_ids``, nesting the row in a struct to avoid a case-insensitive ``user_id``/``User_id`` clash."""
        headers = [HEADER_NAMES[column] for column in id_exprs]
        aliased = [
            expr.cast("string").alias(header)
            for header, expr in zip(headers, id_exprs.values(), strict=True)
        ]
        input_cols = [
            HEADER_NAMES[column]
            for column in id_exprs
            for _ in range(times[column] if times else 1)
        ]
        hasher = FeatureHasher(
            numFeatures=self.buckets, inputCols=input_cols, outputCol="hashed_ids"
        )
        return hasher.transform(
            df.select(F.struct("*").alias("_row"), *aliased)
        ).select("_row.*", "hashed_ids")


def nonzero_positions(vector_col: str) -> Column:
    """Return the indices of a sparse vector's nonzero entries, in ascending order."""
    return F.unwrap_udt(F.col(vector_col))["indices"]


def nonzero_entries(vector_col: str) -> Column:
    """Return a sparse vector's values, aligned with ``nonzero_positions``."""
    return F.unwrap_udt(F.col(vector_col))["values"]


def _with_vector_size_metadata(df: DataFrame, vector_col: str, size: int) -> DataFrame:
    return df.withMetadata(vector_col, {"ml_attr": {"num_attrs": size}})
