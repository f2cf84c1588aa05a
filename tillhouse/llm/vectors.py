"""Double-precision L2 normalization of embeddings, and conversions between Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_embeddings(embeddings: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``vec_id``, the ``passthrough_columns`` and ``unit``, the L2-normalized ``embedding``.

    A row is dropped if its vector is null or zero, contains a null or non-finite component, or does not have the most
    common dimension in the table.
    """
    dim = F.array_size("embedding")
    expected_dim = (
        embeddings.filter(dim > 0).agg(F.mode(dim, deterministic=True)).first()[0]
    )
    vectors = embeddings.filter(dim == (expected_dim or 1)).select(
        F.col("vec_id").cast("long"),
        *passthrough_columns,
        F.col("embedding").cast("array<double>").alias("unit"),
    )
    return vectors.mapInArrow(_normalize, vectors.schema.toNullable())


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to matrix rows. Null components become NaN."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _normalize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        vectors = as_matrix(batch["unit"])
        max_abs = np.abs(vectors).max(axis=1)
        is_valid = np.isfinite(max_abs) & (max_abs > 0)
        # Scaling by a power of two is exact, and prevents overflow and underflow when squaring.
        scaled = np.ldexp(vectors[is_valid], -np.frexp(max_abs[is_valid])[1][:, None])
        unit_vectors = scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
        yield batch.drop_columns("unit").filter(is_valid).append_column(
            "unit", as_lists(unit_vectors)
        )
