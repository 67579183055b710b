"""NumPy and Arrow helpers for vectorized text processing on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 19
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def run_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the sizes of consecutive runs."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    return np.unique(values, return_counts=True)


def find_in_sorted(
    values: np.ndarray, sorted_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of ``values`` found in ``sorted_array`` and their positions in it."""
    if not len(sorted_array):
        return np.empty(0, int), np.empty(0, int)
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    match_indices = np.flatnonzero(sorted_array[positions] == values)
    return match_indices, positions[match_indices]


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(np.full(len(matrix), matrix.shape[1]), matrix.ravel())


def explode_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column, returning the row index and value of each element."""
    return (
        run_indices(pc.list_value_length(column).to_numpy()),
        pc.list_flatten(column).to_numpy(),
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``SLICE_BYTES`` to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes + 1) // SLICE_BYTES)) + 1
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to batches of texts as an Arrow UDF returning ``return_type``.

    Sets a small Arrow batch size on the session unless one is already configured. Spark's default
    is 64 MB, and each task holds several copies of a batch off-heap.
    """
    conf = SparkSession.active().conf
    conf.set(
        _ARROW_BATCH_BYTES_CONF,
        conf.get(_ARROW_BATCH_BYTES_CONF, None) or 4 * SLICE_BYTES,
    )

    @F.arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[batch_slice]) for batch_slice in iter_batch_slices(texts)]
        )

    # Marked nondeterministic only to stop Spark re-evaluating the UDF for a filter on its result.
    return process_batch.asNondeterministic()(text)
