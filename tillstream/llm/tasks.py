"""Helpers for running NumPy and Arrow code on bounded-size batches in Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from tillstream.llm.arrays import lengths_to_offsets, find_runs
from tillstream.sources.workspace import is_local

Batches = Iterator[pa.RecordBatch]

_ROW_OVERHEAD = 32


def sanitise_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias("text")


def select_id_and_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid clashes with output columns."""
    return documents.select(col("doc_id").cast("long"), sanitise_text(), *extra_cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    _add_package_to_worker_path(df.sparkSession)
    return df.groupBy(*group_cols).applyInArrow(lambda group: func(group), schema)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to local workers' PYTHONPATH. On a cluster it must be shipped instead."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        root = Path(__file__).resolve().parents[2]
        paths = [*environment.get("PYTHONPATH", "").split(os.pathsep), str(root)]
        environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def split_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches at row boundaries into slices with about ``target_bytes`` of ``text``."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD
        )
        num_slices = -(-offsets[-1] // target_bytes)
        for start, length in zip(
            *find_runs(offsets[:-1] * num_slices // max(offsets[-1], 1))
        ):
            yield batch.slice(start, length)


def to_bytes_and_offsets(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    concatenated = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    return concatenated, offsets - offsets[0]


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and byte ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and per-row ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
