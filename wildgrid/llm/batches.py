"""Helpers for running NumPy kernels on size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wildgrid.llm.corpus import null_to_empty

MAX_BATCH_BYTES = 4 << 20


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def iter_batches[Values: (pa.Array, pa.RecordBatch)](
    values: Values, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[Values]:
    """Yield consecutive slices of at most ``max_bytes``; an oversized row gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_batches(values[: len(values) // 2], max_bytes)
        yield from iter_batches(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def apply_in_batches(
    kernel: Callable[[pa.Array], pa.Array], col: Column, return_type: str
) -> Column:
    """Apply ``kernel`` to a column in slices, producing a column of SQL type ``return_type``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(kernel, iter_batches(batch))

    # The kernels are deterministic; the flag only stops Spark from re-evaluating them for a filter.
    return F.arrow_udf(run, return_type).asNondeterministic()(col)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
