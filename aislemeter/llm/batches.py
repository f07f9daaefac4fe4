"""Helpers for running NumPy code on texts in size-limited batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 512


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of `texts` within the byte and row limits. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            np.searchsorted(offsets, offsets[start] + MAX_SLICE_BYTES, "right") - 1
        )
        stop = int(np.clip(byte_limit_stop, start + 1, start + MAX_SLICE_ROWS))
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[..., pa.Array],
    result_type: str,
    text: Column | str,
    *extra_cols: Column
) -> Column:
    """Apply `func` as an Arrow UDF, passing a list of complete texts as UTF-8 bytes and one list per extra column.

    Null texts are passed as empty bytes. Only these columns are serialized to the Python worker.
    """

    @arrow_udf(result_type)
    def apply(*columns: pa.Array) -> pa.Array:
        columns = [columns[0].fill_null(b""), *columns[1:]]
        results = [
            func(*[column[batch_slice].to_pylist() for column in columns])
            for batch_slice in iter_text_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    # The UDF is deterministic, but marking it otherwise stops Catalyst from re-evaluating it in a filter on its result.
    return apply.asNondeterministic()(
        (col(text) if isinstance(text, str) else text).cast("binary"), *extra_cols
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
