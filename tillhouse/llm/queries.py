"""Queries that run each operator with its production settings on the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tillhouse.llm.byte_bpe import round_trip
from tillhouse.llm.exact_dedup import mark_duplicates
from tillhouse.llm.jaccard import find_similarity_components
from tillhouse.llm.language_id import LanguageIdentifier
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.pii import PiiDetector
from tillhouse.llm.pii_kinds import PII_TYPES
from tillhouse.llm.quality import assess_quality
from tillhouse.llm.repeats import remove_repeats
from tillhouse.llm.token_counts import count_tokens
from tillhouse.llm.toxicity import DEFAULT_THRESHOLD, ToxicityClassifier

CONTEXT_TOKENS = 2048

EXACT_DUPLICATES_SQL = r"""
WITH bodies AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY body) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(body) AS text_sha256
FROM bodies
WINDOW ranked AS (PARTITION BY body ORDER BY code_points DESC, doc_id)
"""


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet")


def similar_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's connected component and edge count at a Jaccard threshold of 0.85 on 4-word shingles."""
    components = find_similarity_components(
        read_documents(spark, corpus_dir), shingle_words=4, threshold=0.85
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document retained from it."""
    return mark_duplicates(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    ).drop("text")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove repeated substrings of 200+ bytes and return per-document removal counts and a hash of the remainder."""
    return remove_repeats(read_documents(spark, corpus_dir), min_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def pii_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's base span counts by PII type, a hash of those spans, and all spans as kind:start:end."""
    docs = read_documents(spark, corpus_dir)
    detections = (
        PiiDetector.fit(docs)
        .find(docs)
        .withColumn("base", F.filter("spans", lambda span: span.is_base))
    )
    counts = (
        size(_filter_spans_by_kind("base", pii_type.name))
        .cast("long")
        .alias(f"n_{pii_type.name}")
        for pii_type in PII_TYPES
        if pii_type.base
    )
    digest = sha2(_format_spans("base"), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, _format_spans("spans").alias("spans")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for the `held_out` quarter of the documents are excluded from training."""
    docs = read_documents(spark, corpus_dir)
    held_out = _in_fold(2, of=4)
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").filter(~held_out)
    predicted = (col("score") >= DEFAULT_THRESHOLD).cast("int").alias("predicted")
    flagged = ToxicityClassifier.fit(docs, labels).flag(docs)
    return flagged.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def packed_sequences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the documents into 2,048-word sequences and return each piece's bin and offset."""
    return pack_sequences(read_documents(spark, corpus_dir), CONTEXT_TOKENS)


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Identify each document's language. The `held_out` fifth of the documents is excluded from training."""
    docs = read_documents(spark, corpus_dir)
    held_out = _in_fold(0, of=5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def byte_pair_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and the decoded text."""
    return round_trip(
        read_documents(spark, corpus_dir), "byte_bpe_multi_50k.tiktoken"
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many characters fit."""
    counts = count_tokens(
        read_documents(spark, corpus_dir), "word_bpe_49k.json", CONTEXT_TOKENS
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "fitting_chars")


def quality_assessments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filters."""
    return assess_quality(read_documents(spark, corpus_dir))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _filter_spans_by_kind(spans_col: str, kind: str) -> Column:
    return F.filter(spans_col, lambda span: span.kind == kind)


def _format_spans(spans_col: str) -> Column:
    by_type = concat(
        *(_filter_spans_by_kind(spans_col, pii_type.name) for pii_type in PII_TYPES)
    )
    return array_join(
        transform(
            by_type, lambda span: concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )
