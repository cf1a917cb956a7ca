"""Score documents for toxicity with a convolutional classifier and flag them using per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    sequence,
    try_divide,
    xxhash64,
)

from tillhouse.llm.expressions import doc_id, text_bytes, text_hash
from tillhouse.llm.shingles import shingle_hashes
from tillhouse.llm.tasks import map_chunks, decode_strings
from tillhouse.llm.text_cnn import TextCnn
from tillhouse.operators.dedupe import first_per_key
from tillhouse.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100
# Minimum labelled rows per class required to calibrate a language-specific threshold.
MIN_CALIBRATION_ROWS = 10


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained `network`, the full set of `labels`, and the `doc_id` and `fair_score` of its training `examples`."""

    network: TextCnn
    labels: DataFrame
    examples: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 12_000,
        max_bytes: int = 48 << 20,
    ) -> "ToxicityClassifier":
        """Train on documents with a `toxic` label of 0 or 1. Conflicting labels for an ID resolve to 1.

        Training uses untruncated texts sampled by ID hash, capped at `max_examples` rows and `max_bytes` in total,
        with both limits split evenly between the classes. If either class has no examples, every text is scored with
        the smoothed proportion of toxic labels.
        """
        labels = (
            labels.select(doc_id(), col("toxic").cast("int"))
            .filter(col("toxic").isin(0, 1))
            .dropna()
        )
        labels = materialize(
            labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        n_labels, n_toxic = labels.agg(
            count(lit(1)), count_if(col("toxic") == 1)
        ).first()
        samples = _sample_training_examples(
            docs, labels, max_examples // 2, max_bytes // 2
        )
        network = TextCnn()
        scores = network.fit(
            *(list(texts.values()) for texts in samples),
            prevalence=(n_toxic + 0.1) / (n_labels + 1),
        )
        examples = pa.table(
            {
                "doc_id": np.array([*samples[0], *samples[1]], np.int64),
                "fair_score": scores,
            }
        )
        return cls(network, labels, docs.sparkSession.createDataFrame(examples))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `lang` and a `score` from 0 to 1 that depends only on its full text.

        Null text is scored as an empty string. IDs pass through unchanged, including nulls and duplicates. Other
        columns are ignored, and empty input produces empty output.
        """
        network = docs.sparkSession.sparkContext.broadcast(self.network)

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            scores = network.value.score(decode_strings(batch["text"]))
            return batch.drop_columns("text").append_column("score", pa.array(scores))

        texts = docs.select(doc_id(), col("lang").cast("string"), text_bytes())
        return map_chunks(texts, score_batch, "doc_id long, lang string, score double")

    def flag(self, docs: DataFrame) -> DataFrame:
        """Return each row's `score`, its language's `threshold`, and `flagged` (score at or above the threshold).

        Thresholds are calibrated on all labelled rows of `docs`. Null or rare languages use `DEFAULT_THRESHOLD`.
        """
        scored = materialize(self.score(docs))
        labelled = scored.join(self.labels, "doc_id").join(
            self.examples, "doc_id", "left"
        )
        thresholds = materialize(
            calibrate_thresholds(
                labelled.withColumn("score", coalesce("fair_score", "score"))
            )
        )
        joined = scored.join(thresholds, "lang", "left").fillna(
            DEFAULT_THRESHOLD, "threshold"
        )
        return joined.select(
            *scored.columns,
            "threshold",
            (col("score") >= col("threshold")).alias("flagged"),
        )


def calibrate_thresholds(labelled: DataFrame) -> DataFrame:
    """Find the best-F1 `threshold` per `lang` from `score` and `toxic`, breaking ties by distance to the default."""
    score_bin = floor(col("score") * THRESHOLD_STEPS).alias("step")
    histogram = labelled.groupBy("lang", score_bin).agg(
        F.sum("toxic").alias("toxic"), count(lit(1)).alias("rows")
    )
    is_flagged = (col("step") >= col("cut")).cast("int")
    true_positives = F.sum(is_flagged * col("toxic"))
    predicted_positives = F.sum(is_flagged * col("rows"))
    candidates = (
        histogram.withColumn("cut", explode(sequence(lit(1), lit(THRESHOLD_STEPS - 1))))
        .groupBy("lang", (col("cut") / THRESHOLD_STEPS).alias("threshold"))
        .agg(
            try_divide(2 * true_positives, predicted_positives + F.sum("toxic")).alias(
                "f1"
            ),
            least(F.sum("toxic"), F.sum("rows") - F.sum("toxic")).alias("rarer_class"),
        )
        .filter(col("rarer_class") >= MIN_CALIBRATION_ROWS)
    )
    order_by = [desc("f1"), F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold"]
    return first_per_key(candidates, ["lang"], order_by).select("lang", "threshold")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, bytes_per_class: int
) -> list[dict[int, str]]:
    """Sample clean and toxic texts, each keyed by ID. Broadcast and collected data stay within the given limits."""
    id_hash = xxhash64("doc_id")
    n_bytes = F.length("text")
    clean, toxic = (
        labels.filter(col("toxic") == label).orderBy(id_hash).limit(rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select(doc_id(), text_hash(), text_bytes()).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    texts = materialize(
        first_per_key(
            texts.filter(n_bytes <= bytes_per_class), ["doc_id"], ["text_hash"]
        )
    )
    cumulative_bytes, hash_cutoffs = [0, 0], [0, 0]
    for label, hash_value, length in sorted(
        texts.select("toxic", id_hash, n_bytes).collect()
    ):
        cumulative_bytes[label] += length
        if cumulative_bytes[label] <= bytes_per_class:
            hash_cutoffs[label] = hash_value
    sample = texts.filter(id_hash <= lit(hash_cutoffs)[col("toxic")]).toArrow()

    # Deduplicate each class by minimum shingle hash; near-duplicates would leak labels through shared benign words.
    examples_by_class = [{}, {}]
    seen_signatures = set()
    for index in np.argsort(sample["doc_id"].to_numpy()):
        text, label = sample["text"].slice(index, 1), sample["toxic"][index].as_py()
        if (
            signature := (label, shingle_hashes(text, 8)[0].min(initial=2**64 - 1))
        ) not in seen_signatures:
            seen_signatures.add(signature)
            examples_by_class[label][sample["doc_id"][index].as_py()] = decode_strings(
                text
            )[0]
    return examples_by_class
