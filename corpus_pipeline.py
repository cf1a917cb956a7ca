"""From raw documents to packed training sequences: filter, deduplicate, mask personal data, and pack.

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input columns. See each operator's documentation for how it handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tillhouse.llm.exact_dedup import drop_exact_duplicates
from tillhouse.llm.jaccard import drop_near_duplicates
from tillhouse.llm.packing import pack_sequences
from tillhouse.llm.pii import PiiDetector
from tillhouse.llm.quality import drop_low_quality
from tillhouse.llm.queries import CONTEXT_TOKENS, read_documents
from tillhouse.session import open_session
from tillhouse.sources.scratch import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive, or does not match any language in the corpus."""
    return drop_low_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest document and breaking ties by lowest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID per connected component of near-duplicates (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars` if present. No rows are dropped."""
    redacted_df = PiiDetector.fit(docs).redact(docs)
    return (
        redacted_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_sequences(docs, CONTEXT_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to a subdirectory named after the stage, then read back for the next
    stage. `output_dir` defaults to a scratch directory. Existing output is never overwritten.
    """
    docs = read_documents(spark, sf_dir)
    output_dir = output_dir or scratch_folder(spark, "pipeline")
    for stage_name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output_dir}/{stage_name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    folders = parser.parse_args()
    run(open_session("corpus-pipeline"), folders.corpus, folders.output)
