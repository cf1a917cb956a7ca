"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder, unique_name

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. In local mode, create a temporary one if none is configured."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(
        Folder(spark, f"file:{tempfile.gettempdir()}").make_folder_until_exit(
            "tillhouse"
        )
    )
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder, deleted when the active `scratch_scope` ends or else on application exit."""
    if scope_path := _scope.get():
        return Folder(spark, scope_path).make_folder(unique_name(prefix))
    return Folder(spark, shared_folder(spark)).make_folder_until_exit(prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch folders on exit so they do not accumulate in a long-running stream."""
    with Folder(spark, shared_folder(spark)).temporary_folder("scope") as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates lineage in a way that survives executor loss, and gives downstream joins accurate size statistics.
    """
    return _write_and_read_back(rows, scratch_folder(rows.sparkSession, "rows"))


@contextmanager
def loop_storage(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for loops. Each result is deleted after the next is written, the last on exit."""
    with ExitStack() as stack:

        def checkpoint(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return _write_and_read_back(
                    rows,
                    stack.enter_context(
                        Folder(spark, shared_folder(spark)).temporary_folder("loop")
                    ),
                )

        yield checkpoint


def _write_and_read_back(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/data")
