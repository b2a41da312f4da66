"""Helpers that turn Arrow batches into NumPy arrays inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_vector(vector: Column) -> Column:
    """True for a vector that is not null, not empty and has only finite components."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    )
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A list column as a matrix of doubles; shorter vectors are padded with zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == width).all():
        return values.reshape(-1, width)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width)[None, :] < lengths[:, None]] = values
    return matrix


def whole_runs(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no run of equal keys is cut in two.

    Yields tables together with the run number of each row.
    """
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        runs = _run_numbers(rest, keys)
        if len(runs) and runs[-1] > 0:
            cut = int(np.searchsorted(runs, runs[-1]))
            yield rest.slice(0, cut), runs[:cut]
            rest = rest.slice(cut).combine_chunks()
    if rest is not None and rest.num_rows:
        yield rest, _run_numbers(rest, keys)


def _run_numbers(table: pa.Table, keys: list[str]) -> np.ndarray:
    changes = np.zeros(table.num_rows, dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changes[1:] |= values[1:] != values[:-1]
    return np.cumsum(changes)


def join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the groups that the pairs (left, right) connect.

    ``labels`` gives each item the smallest item of its group.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        np.minimum.at(labels, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter
