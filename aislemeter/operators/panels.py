"""Fit one small model per group on panel data with many items and few periods.

The models' sufficient statistics are sums of period-by-period matrices. Each task pre-aggregates them for its own
items, so a large group is distributed across many tasks and only the partial sums are merged in a single task.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Takes two item-by-period matrices, a 0/1 presence mask and the values (0 where missing); returns the matrices to sum.
SummarizeFn = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]
# Takes the summed matrices; returns one value per period for each result column, NaN for null.
SolveFn = Callable[..., Sequence[np.ndarray]]


@dataclass(frozen=True)
class _Sums:
    periods: np.ndarray
    matrices: np.ndarray

    def __add__(self, other: "_Sums") -> "_Sums":
        periods = np.union1d(self.periods, other.periods)
        matrices = np.zeros((len(self.matrices), len(periods), len(periods)))
        for operand in (self, other):
            indices = np.searchsorted(periods, operand.periods)
            matrices[:, indices[:, None], indices] += operand.matrices
        return _Sums(periods, matrices)


def _compute_sums(series: pa.ListArray, summarize: SummarizeFn) -> _Sums:
    dates, values = series.flatten().flatten()
    periods, col_indices = np.unique(
        dates.view(pa.int32()).to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(series)), pc.list_value_length(series))
    presence_mask, value_matrix = np.zeros((2, len(series), len(periods)))
    presence_mask[row_indices, col_indices], value_matrix[row_indices, col_indices] = (
        1,
        values.to_numpy(),
    )
    return _Sums(periods, np.stack(summarize(presence_mask, value_matrix)))


def _deserialise_sums(batch: pa.RecordBatch) -> Iterator[_Sums]:
    for periods, matrices in zip(batch["periods"], batch["matrices"]):
        yield _Sums(
            periods.values.to_numpy(),
            matrices.values.to_numpy().reshape(-1, len(periods), len(periods)),
        )


def fit_panels(
    df: DataFrame,
    keys: Sequence[str],
    summarize: SummarizeFn,
    solve: SolveFn,
    output_ddl: str,
) -> DataFrame:
    """Fit a model per group and return one row per group and period.

    `df` has one row per item, with `keys` and a `series` array of (date, double) structs. The result has `keys` and
    the columns declared in `output_ddl`: the period's date, followed by the outputs of `solve`.
    """
    key_fields = [df.schema[key] for key in keys]
    sums_type = StructType(
        [*key_fields, *StructType.fromDDL("periods array<int>, matrices array<double>")]
    )
    result_type = StructType([*key_fields, *StructType.fromDDL(output_ddl)])
    sums_schema = to_arrow_schema(sums_type)
    result_schema = to_arrow_schema(result_type)

    def iter_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, _Sums]]:
        for batch in batches:
            start = 0
            for key, rows in groupby(zip(*[batch[name].to_pylist() for name in keys])):
                length = sum(1 for _ in rows)
                yield key, _compute_sums(
                    batch["series"].slice(start, length), summarize
                )
                start += length

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key, partials in groupby(iter_partial_sums(batches), itemgetter(0)):
            sums = reduce(add, map(itemgetter(1), partials))
            yield pa.record_batch(
                [[value] for value in (*key, sums.periods, sums.matrices.ravel())],
                sums_schema,
            )

    def solve_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = reduce(
            add, (partial for batch in batches for partial in _deserialise_sums(batch))
        )
        key_arrays = [
            *[pa.repeat(value, len(sums.periods)) for value in key],
            pa.array(sums.periods).view(pa.date32()),
        ]
        result_arrays = [
            pa.array(values, from_pandas=True) for values in solve(*sums.matrices)
        ]
        yield pa.record_batch([*key_arrays, *result_arrays], result_schema)

    # Rebalancing keeps a small group in one partition and splits a large one.
    rebalanced_df = (
        df.select(*keys, "series").hint("rebalance", *keys).sortWithinPartitions(*keys)
    )
    return (
        rebalanced_df.mapInArrow(aggregate_partition, sums_type)
        .groupBy(*keys)
        .applyInArrow(solve_group, result_type)
    )
