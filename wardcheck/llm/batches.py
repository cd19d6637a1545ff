"""Running Python over Arrow batches, one partition at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Functions of this package travel to the executors with the query, which need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules["wardcheck.llm"])


def field(df: DataFrame, column: str, name: str) -> T.StructField:
    """A result field that carries the values of an input column."""
    return T.StructField(name, df.schema[column].dataType, True)


def map_rows(df: DataFrame, partition: Callable[[Iterator[tuple[list, ...]]], Iterable[list[tuple] | tuple[np.ndarray, ...]]],
             fields: list[T.StructField], batch_rows: int | None = None) -> DataFrame:
    """Apply ``partition`` to the batches of each partition, which have ``batch_rows`` rows at most if given.

    It receives an iterator of batches, each a tuple of column value lists, and yields lists of
    result rows, or tuples of result columns, so no more than one batch and its results are held at a time.
    """
    schema = T.StructType(fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = (tuple(c.to_pylist() for c in b.slice(i, batch_rows).columns)
                  for b in batches for i in range(0, max(1, b.num_rows), batch_rows or max(1, b.num_rows)))
        for rows in partition(inputs):
            columns = rows if isinstance(rows, tuple) else list(zip(*rows))
            if columns:
                arrays = [pa.array(values, t) for values, t in zip(columns, arrow.types)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)
