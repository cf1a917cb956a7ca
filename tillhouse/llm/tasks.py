"""Helpers for running NumPy code in Spark tasks on bounded chunks of Arrow data."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.llm.arrays import lengths_to_offsets, find_runs
from tillhouse.sources.files import Folder, unique_name
from tillhouse.sources.scratch import shared_folder

# The NumPy code needs tens of bytes of memory per byte of text, so cap chunks independently of Spark's batch size.
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 12

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library's source to the executors once per application, so it need not be installed there."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_source_files(
            resources.files("tillhouse"), "tillhouse"
        ):
            archive.writestr(name, source)
    folder = Folder(
        spark, Folder(spark, shared_folder(spark)).make_folder_until_exit("library")
    )
    name = f"{unique_name('tillhouse')}.zip"
    folder.create_bytes(name, buffer.getvalue())
    spark.sparkContext.addPyFile(folder.uri(name))
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches, after shipping this library to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each chunk produced by `iter_chunks`. `df` must have a binary `text` column."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str | Column],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Group by `keys` and apply `func` to each group. The caller must bound the group size."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of at most `CHUNK_ROWS` rows and `chunk_bytes` of `text`. An oversized text gets its own chunk."""
    for batch in batches:
        _, offsets = flatten_binary_column(batch["text"])
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                int(
                    np.searchsorted(offsets, offsets[start] + chunk_bytes, side="right")
                )
                - 1
                - start
            )
            num_rows = min(max(rows_within_limit, 1), CHUNK_ROWS)
            yield batch.slice(start, num_rows)
            start += num_rows


def decode_strings(column: pa.Array) -> list[str]:
    """Decode a binary column as UTF-8, replacing malformed sequences with U+FFFD."""
    return [value.decode(errors="replace") for value in column.to_pylist()]


def flatten_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary column's contents as a flat array of `dtype`, along with the row offsets into that array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def to_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack flat values into a binary column; the inverse of `flatten_binary_column`.

    Spark copies a binary value in one operation, whereas it copies an array element by element.
    """
    offsets_buffer = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))],
    )


def to_list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list column from flat values and per-row lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_records(shuffle_keys: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Pack small records into one row per shuffle key (`address`), with each field's values as one binary value."""
    order = np.argsort(
        shuffle_keys.astype(np.min_scalar_type(shuffle_keys.max(initial=0))),
        kind="stable",
    )
    starts, lengths = find_runs(shuffle_keys[order])
    columns = {
        name: to_binary_column(values[order], lengths)
        for name, values in fields.items()
    }
    return pa.table(
        {"address": shuffle_keys[order[starts]].astype(np.int64), **columns}
    )


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
