"""Exact deduplication of documents, ignoring whitespace, for a corpus that grows by immutable snapshots.

Sealing a batch aggregates its digests and builds binary fuse filters over them. Digests from later batches are checked
against those filters, and only the positives are looked up in the stored digests. Texts whose digest matches another,
in an earlier snapshot or in the same batch, are then compared byte for byte.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    isnull,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tillhouse.llm.expressions import doc_id, text_or_empty, remove_whitespace
from tillhouse.llm.fuse_filter import FuseFilter
from tillhouse.llm.tasks import map_groups, ship_library
from tillhouse.sources.scratch import materialize, scratch_folder

# Approximate number of digests per task when building or probing a filter.
DIGESTS_PER_TASK = 500_000

_DIGEST_SCHEMA = "digest binary, copies long"
_FILTER_SCHEMA = (
    "bucket long, buckets long, seed long, segment_length long, table binary"
)
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept", "text_sha256")


@dataclass(frozen=True)
class Snapshot:
    """An immutable set of documents, their distinct `digests` with counts (`copies`), and their fuse `filters`."""

    documents: DataFrame
    digests: DataFrame
    filters: DataFrame

    @classmethod
    def seal(cls, documents: DataFrame, folder: str | None = None) -> "Snapshot":
        """Index `documents` in a new `folder`, or in scratch space. An existing index is never overwritten."""
        folder = folder or scratch_folder(documents.sparkSession, "snapshot")
        digest_counts = documents.groupBy(_digest().alias("digest")).agg(
            count(lit(1)).alias("copies")
        )
        digest_counts.write.parquet(f"{folder}/digests")
        digests = documents.sparkSession.read.schema(_DIGEST_SCHEMA).parquet(
            f"{folder}/digests"
        )
        buckets = max(math.ceil(digests.count() / DIGESTS_PER_TASK), 1)
        keys = digests.select(
            _filter_key(), pmod(_filter_key(), buckets).alias("bucket")
        )
        filters = map_groups(
            keys,
            ["bucket"],
            lambda bucket: _build_filter(bucket, buckets),
            _FILTER_SCHEMA,
        )
        filters.write.parquet(f"{folder}/filters")
        return cls.open(documents, folder)

    @classmethod
    def open(cls, documents: DataFrame, folder: str) -> "Snapshot":
        """Load the snapshot of `documents` from the index that `seal` wrote to `folder`."""
        spark = documents.sparkSession
        digests = spark.read.schema(_DIGEST_SCHEMA).parquet(f"{folder}/digests")
        return cls(
            documents,
            digests,
            spark.read.schema(_FILTER_SCHEMA).parquet(f"{folder}/filters"),
        )

    def screen(self, batch: "Snapshot") -> DataFrame:
        """Return each `digest` in `batch` that passes the filters (no false negatives, 1/256 false positive rate).

        Filters grow with the snapshot, so they are not broadcast. Each is sent only to the tasks that probe its bucket.
        """
        buckets = self.filters.agg(F.max("buckets")).first()[0] or 1
        splits = max(math.ceil(batch.digests.count() / (buckets * DIGESTS_PER_TASK)), 1)
        probes = batch.digests.select(
            "digest", _filter_key(), pmod(_filter_key(), buckets * splits).alias("task")
        )
        task_ids = sequence(
            "bucket", lit(buckets * splits - 1), lit(buckets).cast("long")
        )
        filters = self.filters.withColumn("task", explode(task_ids))
        ship_library(probes.sparkSession)
        return (
            probes.groupBy("task")
            .cogroup(filters.groupBy("task"))
            .applyInArrow(_probe_filter, "digest binary")
        )

    def known_digests(self, batch: "Snapshot") -> DataFrame:
        """Return each `digest` in `batch` that also exists in this snapshot."""
        return self.digests.join(self.screen(batch), "digest", "left_semi").select(
            "digest"
        )


def mark_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Group texts that are equal after removing ASCII whitespace, splitting the input into `batches` snapshots.

    Returns every row with `keep_id` (the id of the row retained for its group), `group_size`, `kept` and
    `text_sha256` (of the text without whitespace). The row with the most code points is kept; the lowest id breaks ties.

    Null, empty and blank texts are equal. Long texts are not truncated. Null ids sort last. Exactly one row per group
    is `kept`, even among identical rows. Existing columns with the output names are replaced. Empty input returns no rows.
    """
    return mark_duplicates_across(_snapshot_in_batches(docs, batches))


def mark_duplicates_across(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Mark duplicates across one or more snapshots, with the same output as `mark_duplicates`."""
    names = snapshots[0].documents.columns
    input_cols = [
        col(alias).alias(name)
        for alias, name in zip(_positional_aliases(names), names)
        if name.lower() not in _DEDUP_COLUMNS
    ]
    return _with_dedup_columns(snapshots).select(*input_cols, *_DEDUP_COLUMNS)


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows that `mark_duplicates` keeps, preserving all input columns regardless of their names."""
    return (
        _with_dedup_columns(_snapshot_in_batches(docs, batches))
        .filter("kept")
        .select(_positional_aliases(docs.columns))
        .toDF(*docs.columns)
    )


def _snapshot_in_batches(docs: DataFrame, batches: int) -> list[Snapshot]:
    if batches < 1:
        raise ValueError("there must be at least one batch")
    batch_id = pmod(xxhash64(doc_id()), batches)
    return [Snapshot.seal(docs.filter(batch_id == i)) for i in range(batches)]


def _with_dedup_columns(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Add the deduplication columns to all rows. Input columns use `_positional_aliases` to avoid name collisions."""
    matches = [
        batch.digests.filter(col("copies") > 1).select("digest") for batch in snapshots
    ]
    matches += [
        earlier.known_digests(batch)
        for i, batch in enumerate(snapshots)
        for earlier in snapshots[:i]
    ]
    # Duplicate digests grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    duplicate_digests = materialize(_union_by_name(matches).distinct()).hint(
        "shuffle_hash"
    )

    documents = _union_by_name(snapshot.documents for snapshot in snapshots)
    names = documents.columns
    aliases = _positional_aliases(documents.columns)
    rows = documents.select("*", doc_id(), _digest()).toDF(*aliases, "doc_id", "digest")
    singleton_cols = {
        "keep_id": col("doc_id"),
        "group_size": lit(1).cast("long"),
        "kept": lit(True),
    }
    # Avoid semi and anti joins: Spark would push them through the union and repeat them for each snapshot.
    verified = _verify_digest_matches(
        rows.join(duplicate_digests, "digest"), col(aliases[names.index("text")])
    )
    flagged = rows.join(
        duplicate_digests.withColumn("is_contested", lit(True)), "digest", "left"
    )
    marked = (
        flagged.filter(isnull("is_contested"))
        .drop("is_contested")
        .withColumns(singleton_cols)
        .unionByName(verified)
    )
    return marked.withColumn("text_sha256", lower(F.hex("digest")))


def _verify_digest_matches(rows: DataFrame, text: Column) -> DataFrame:
    """Mark duplicates by text among rows that share a digest. They are counted before the shuffle, never collected."""
    text = coalesce(text, lit(""))
    sort_key = struct(-length(text), isnull("doc_id"), "doc_id", "number")
    rows = materialize(rows.withColumn("number", monotonically_increasing_id()))
    rows = rows.withColumn("body", remove_whitespace(text))
    groups = rows.groupBy("digest", "body").agg(
        F.min(sort_key).alias("best"), count(lit(1)).alias("group_size")
    )
    dedup_cols = {
        "keep_id": col("best.doc_id"),
        "kept": col("best.number") == col("number"),
    }
    return (
        rows.join(materialize(groups), ["digest", "body"])
        .withColumns(dedup_cols)
        .drop("body", "best", "number")
    )


def _positional_aliases(names: Sequence[str]) -> list[str]:
    return [f"column_{i}" for i in range(len(names))]


def _digest() -> Column:
    return unhex(sha2(remove_whitespace(text_or_empty()), 256))


def _filter_key() -> Column:
    return xxhash64("digest").alias("key")


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _build_filter(keys: pa.Table, buckets: int) -> pa.Table:
    fuse_filter = FuseFilter.of(keys["key"].to_numpy())
    bucket_fields = {"bucket": keys["bucket"][0].as_py(), "buckets": buckets}
    filter_fields = {
        "seed": fuse_filter.seed,
        "segment_length": fuse_filter.segment_length,
        "table": fuse_filter.table.tobytes(),
    }
    return pa.Table.from_pylist([bucket_fields | filter_fields])


def _probe_filter(probes: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(probes.num_rows, bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["table"], np.uint8)
        )
        is_candidate |= fuse_filter.may_contain(probes["key"].to_numpy())
    return probes.select(["digest"]).filter(is_candidate)
