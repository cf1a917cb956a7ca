"""File stream sources and job runners that apply each micro-batch to the warehouse exactly once."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, isnotnull, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.schemas import BUILD
from tillhouse.sources.csv_feeds import file_name_of
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.warehouse import ChangeSet, ConcurrentChangeError, Warehouse

# Maximum attempts per batch when concurrent jobs keep modifying its tables.
MAX_PUBLISH_ATTEMPTS = 5

BatchStep = Callable[[ChangeSet, DataFrame], object]
# Receives a mapping from each file name to the paths of its part files.
FileStep = Callable[[ChangeSet, Mapping[str, list[str]]], object]
_ChangeStep = Callable[[ChangeSet], object]


class WarehouseRebuiltError(RuntimeError):
    """Raised when the warehouse is rebuilt while a stream is running. Restart the stream to reprocess all its files."""


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving under `folder` as a streaming DataFrame."""
    reader = (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )
    return reader.schema(schema).option("recursiveFileLookup", True).parquet(folder)


def union_streams(**streams: DataFrame) -> DataFrame:
    """Union named streams so they share micro-batches. Use `select_stream_rows` to split a batch by source."""
    combined, *remaining = (
        df.select(struct("*").alias(name)) for name, df in streams.items()
    )
    for stream in remaining:
        combined = combined.unionByName(stream, allowMissingColumns=True)
    return combined


def select_stream_rows(batch: DataFrame, name: str) -> DataFrame:
    """Return the rows of a `union_streams` batch that came from the stream called `name`."""
    return batch.filter(isnotnull(name)).select(f"{name}.*")


def checkpoint_dir(warehouse: Warehouse, name: str) -> str:
    """Return the job's checkpoint location. Each warehouse rebuild starts with fresh checkpoints."""
    return (
        warehouse.folder
        / f"_checkpoints/{warehouse.snapshot().progress.get(BUILD, 'first-build')}/{name}"
    )


def start_job(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None,
) -> StreamingQuery:
    """Start a streaming query that runs `step` on each micro-batch of `stream`.

    `every` is the trigger interval, such as '30 seconds'. If it is None, the query processes all available data and stops.

    A step's writes are committed atomically with the batch ID. A failed batch therefore leaves no partial output, and
    a batch that Spark replays after it was committed is skipped.
    """
    return _start_query(
        stream,
        warehouse,
        name,
        lambda batch: [lambda change: step(change, batch)],
        every,
    )


def start_file_job(
    warehouse: Warehouse,
    folder: str,
    name: str,
    step: FileStep,
    files_per_batch: int | None,
    every: str | None,
) -> StreamingQuery:
    """Like `start_job`, but for files arriving under `folder`. Pending files are processed in file name order.

    Spark would batch them by modification time, so all new paths are read at once and split into chunks here instead.
    """

    def process_files(files: Mapping[str, list[str]], change: ChangeSet) -> None:
        step(change, files)

    def split_batch(batch: DataFrame) -> Iterable[_ChangeStep]:
        # Safe to collect: Spark's file source already keeps these paths in memory.
        pending_files = sorted(
            batch.groupBy("file_name").agg(collect_list("path")).collect()
        )
        chunk_size = files_per_batch or max(len(pending_files), 1)
        return (
            partial(process_files, dict(pending_files[start : start + chunk_size]))
            for start in range(0, len(pending_files), chunk_size)
        )

    file_source = warehouse.spark.readStream.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    file_source = file_source.schema(
        "path string, modificationTime timestamp, length long, content binary"
    ).load(folder)
    file_paths = file_source.select(
        file_name_of(col("_metadata.file_path")).alias("file_name"), "path"
    )
    return _start_query(file_paths, warehouse, name, split_batch, every)


def _start_query(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    split_batch: Callable[[DataFrame], Iterable[_ChangeStep]],
    every: str | None,
) -> StreamingQuery:
    build_id = warehouse.snapshot().progress.get(BUILD)

    def commit_step(step: _ChangeStep, query_id: str, position: list[int]) -> None:
        with warehouse.change() as change:
            if change.progress.get(BUILD) != build_id:
                raise WarehouseRebuiltError(
                    f"{warehouse.folder.path} was rebuilt while {name} ran"
                )
            last_progress = change.progress.get(f"stream {name}")
            if not (
                last_progress
                and last_progress["query"] == query_id
                and last_progress["position"] >= position
            ):
                with scratch_scope(warehouse.spark):
                    step(change)
                change.progress[f"stream {name}"] = {
                    "query": query_id,
                    "position": position,
                }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with a new checkpoint, which also has a new query ID.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        for step_index, step in enumerate(split_batch(batch)):
            _retry_on_conflict(
                warehouse, partial(commit_step, step, query_id, [batch_id, step_index])
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir(warehouse, name))


def _retry_on_conflict(warehouse: Warehouse, commit: Callable[[], None]) -> None:
    """Retry a failed `commit` after a concurrent commit, which may have changed a table or removed a file being read."""
    for attempts_left in reversed(range(MAX_PUBLISH_ATTEMPTS)):
        base_commit = warehouse.last_commit()
        try:
            return commit()
        except (ConcurrentChangeError, Py4JJavaError):
            if not attempts_left or warehouse.last_commit() == base_commit:
                raise
