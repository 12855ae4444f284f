"""Input embedding validation and exact cosine similarity."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VALUES_PER_STEP = 2**18


def select_vectors(embeddings: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `vec_id`, `vector`, `dimension` and `extra_cols`, deduplicated by id.

    The vector is null if the embedding is null or zero, or has a null or non-finite component. For
    duplicate ids, the row with the greatest vector is kept.
    """
    embedding = F.col("embedding")
    if embeddings.schema["embedding"].dataType.simpleString() != "array<float>":
        embedding = embedding.cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < float("inf"))
    vector = F.when(
        is_finite & F.exists(embedding, lambda value: value != 0), embedding
    )
    rows = embeddings.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"),
        F.struct(vector.alias("vector"), *extra_cols).alias("row"),
    )
    deduplicated = (
        rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    )
    return deduplicated.withColumn("dimension", F.array_size("vector"))


class Vectors:
    """A batch of double-precision vectors with the same dimension."""

    def __init__(self, column: pa.Array) -> None:
        values = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
        # Scale by a power of two to keep squares in floating-point range without changing cosines.
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))

    def __len__(self) -> int:
        return len(self.values)

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def cosines(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute the cosine similarity of each pair of rows.

        Equal pairs give bit-identical results regardless of their position.
        """
        chunk_size = max(_VALUES_PER_STEP // self.values.shape[1], 1)
        dots = np.empty(len(left))
        for offset in range(0, len(left), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            dots[chunk] = (self.values[left[chunk]] * self.values[right[chunk]]).sum(
                axis=1
            )
        return dots / (self.norms[left] * self.norms[right])


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
