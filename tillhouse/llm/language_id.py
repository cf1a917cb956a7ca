"""Language identification by selecting the letter n-gram model with the lowest cross-entropy (bits per symbol)."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    get,
    isnotnull,
    lit,
    log2,
    map_from_arrays,
    percentile,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.arrays import factorize
from tillhouse.llm.expressions import bind_once, doc_id, text_bytes, total
from tillhouse.llm.kneser_ney import NgramQuery, LetterNgramModel, extract_letter_ngrams
from tillhouse.llm.tasks import iter_chunks, map_chunks, map_partitions, decode_strings
from tillhouse.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# One in this many texts is held out for calibration. The final models are also trained on the held-out texts.
CALIBRATION_MODULUS = 10
SHARPNESS_GRID = (0.25, 0.5, 1.0, 2.0, 4.0, 8.0)
# A quantile from a small sample is too strict, so this margin is added to the rejection threshold.
SLACK_BITS = 0.5
MIN_SCORE = 0.5
COUNTS_PER_TASK = 500_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language n-gram `models`, their cross-entropy `limits`, and the softmax inverse temperature (`sharpness`)."""

    languages: Sequence[str]
    models: Sequence[LetterNgramModel]
    limits: Sequence[float]
    sharpness: float

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_grams: int = 1_000_000, acceptance: float = 0.99
    ) -> "LanguageIdentifier":
        """Train on the full `text` of every row that has a non-null `lang` and at least one letter.

        N-grams are counted over all rows. The models are broadcast, so they keep only each language's most frequent
        n-grams, up to `max_grams` in total. Limits are calibrated to accept at least the fraction `acceptance` of a
        language's held-out texts. Duplicate rows are counted each time.
        """
        labelled = labelled.select(col("lang").cast("string"), text_bytes()).filter(
            isnotnull("lang")
        )
        labelled = labelled.withColumn(
            "aside", pmod(xxhash64("text"), CALIBRATION_MODULUS) == 0
        )
        partial_counts = map_partitions(
            labelled, _count_ngrams, "lang string, gram long, count long, aside long"
        )
        sums = (F.sum(name).alias(name) for name in ("count", "aside"))
        counts = _collect_top_ngrams(
            materialize(partial_counts.groupBy("lang", "gram").agg(*sums)), max_grams
        )

        languages = sorted(counts["lang"].unique().to_pylist())
        models = []
        calibration_models = []
        for language in languages:
            language_counts = counts.filter(pc.equal(counts["lang"], language))
            ngrams, totals, holdout = (
                language_counts[name].to_numpy() for name in ("gram", "count", "aside")
            )
            models.append(LetterNgramModel(ngrams.view(np.uint64), totals))
            calibration_models.append(
                LetterNgramModel(
                    ngrams.view(np.uint64)[totals > holdout],
                    (totals - holdout)[totals > holdout],
                )
            )
        return cls(
            languages,
            models,
            *_calibrate(
                labelled.filter("aside"), languages, calibration_models, acceptance
            ),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, most likely language `lang_pred`, its `score` from 0 to 1 and `bits_per_symbol`.

        A row is `rejected` if it exceeds that language's cross-entropy limit or scores below 0.5. Null texts and texts
        without letters get 'und' with score 0, as do all texts if no models were trained. Ties are broken by language
        name. Long texts are not truncated. Ids are passed through, including nulls and duplicates. Other columns are
        ignored. Empty input returns no rows.
        """
        scored = _score_texts(
            docs.select(doc_id(), text_bytes()), "doc_id long", self.models
        )
        min_bits = when(col("symbols") > 0, array_min("bits"))
        best_index = (array_position("bits", min_bits) - 1).cast("int")
        score = when(
            isnotnull(min_bits), _language_probability(min_bits, self.sharpness)
        ).otherwise(0.0)
        language = get(lit(list(self.languages)).cast("array<string>"), best_index)
        limit = get(lit(list(self.limits)).cast("array<double>"), best_index)
        return scored.select(
            "doc_id",
            coalesce(language, lit(UNDETERMINED)).alias("lang_pred"),
            score.alias("score"),
            min_bits.alias("bits_per_symbol"),
            ((score < MIN_SCORE) | (min_bits > limit)).alias("rejected"),
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count n-grams per language, in all texts and in held-out texts. Partial counts are flushed when the buffer fills."""
    buffer: dict[tuple[str, bool], list[tuple[np.ndarray, np.ndarray]]] = {}
    for chunk in iter_chunks(batches):
        texts_by_key: dict[tuple[str, bool], list[str]] = {}
        for *key, text in zip(
            chunk["lang"].to_pylist(),
            chunk["aside"].to_pylist(),
            decode_strings(chunk["text"]),
        ):
            texts_by_key.setdefault(tuple(key), []).append(text)
        for key, texts in texts_by_key.items():
            buffer.setdefault(key, []).append(
                np.unique(extract_letter_ngrams(texts)[0], return_counts=True)
            )
        if _entries(buffer) > 2 * COUNTS_PER_TASK:
            buffer = {
                key: [_merge_counts(partial_counts)]
                for key, partial_counts in buffer.items()
            }
            if _entries(buffer) > COUNTS_PER_TASK:
                yield from _flush_counts(buffer)
    yield from _flush_counts(buffer)


def _entries(buffer: dict) -> int:
    return sum(
        len(ngrams)
        for partial_counts in buffer.values()
        for ngrams, _ in partial_counts
    )


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    ngrams, counts = map(np.concatenate, zip(*partial_counts))
    ngrams, ngram_ids = factorize(ngrams)
    return ngrams, np.bincount(ngram_ids, counts).astype(np.int64)


def _flush_counts(buffer: dict) -> Iterator[pa.RecordBatch]:
    while buffer:
        (language, is_holdout), partial_counts = buffer.popitem()
        ngrams, counts = _merge_counts(partial_counts)
        columns = {
            "gram": ngrams.view(np.int64),
            "count": counts,
            "aside": counts * is_holdout,
        }
        yield pa.record_batch({"lang": pa.repeat(language, len(ngrams)), **columns})


def _collect_top_ngrams(counts: DataFrame, max_grams: int) -> pa.Table:
    """Collect each language's most frequent n-grams, splitting the `max_grams` budget equally across languages."""
    count_bin = floor(8 * log2("count"))
    bin_sizes = counts.groupBy("lang", count_bin.alias("band")).agg(
        count(lit(1)).alias("grams")
    )
    histograms = (
        bin_sizes.groupBy("lang")
        .agg(collect_list(struct("band", "grams")))
        .take(MAX_LANGUAGES + 1)
    )
    if len(histograms) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    running_totals, min_bins = Counter(), {}
    for language, histogram in histograms:
        for bin_id, num_ngrams in sorted(histogram, reverse=True):
            running_totals[language] += num_ngrams
            if running_totals[language] <= max_grams / len(histograms):
                min_bins[language] = bin_id
    cutoffs = map_from_arrays(
        lit(list(min_bins)).cast("array<string>"), lit(list(min_bins.values()))
    )
    return counts.filter(count_bin >= cutoffs[col("lang")]).toArrow()


def _calibrate(
    holdout: DataFrame,
    languages: list[str],
    models: Sequence[LetterNgramModel],
    acceptance: float,
) -> tuple[list[float], float]:
    """Return each language's cross-entropy limit and the sharpness that minimizes squared error on `holdout`."""
    language_position = array_position(
        lit(languages).cast("array<string>"), col("lang")
    )
    scored = _score_texts(holdout.select("lang", "text"), "lang string", models).filter(
        col("symbols") > 0
    )
    scored = scored.withColumn(
        "own", get("bits", (language_position - 1).cast("int"))
    ).filter(isnotnull("own"))
    errors = array(
        *(
            F.sum((1 - _language_probability(col("own"), sharpness)) ** 2)
            for sharpness in SHARPNESS_GRID
        )
    )
    # Rounding reduces the number of distinct values, which limits the memory used by the exact percentile.
    stats = (
        scored.groupBy("lang")
        .agg(percentile(F.round("own", 2), acceptance), errors)
        .collect()
    )
    limits = {language: quantile + SLACK_BITS for language, quantile, _ in stats}
    total_errors = np.round(np.sum([row[2] for row in stats], axis=0), 6)
    return [limits.get(language, math.inf) for language in languages], SHARPNESS_GRID[
        np.argmin(total_errors)
    ]


def _language_probability(target_bits: Column, sharpness: float) -> Column:
    """Return the softmax probability of the language with cross-entropy `target_bits`. Logits scale with sqrt(length)."""
    scale = sharpness * sqrt("symbols")
    return bind_once(
        target_bits,
        lambda target: 1
        / total(transform("bits", lambda bits: exp(scale * (target - bits)))),
    )


def _score_texts(
    texts: DataFrame, passthrough_field: str, models: Sequence[LetterNgramModel]
) -> DataFrame:
    """Replace `text` with its number of `symbols` (0 if it has no letters) and each model's `bits` per symbol."""
    broadcast_models = texts.sparkSession.sparkContext.broadcast(models)

    def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, offsets = extract_letter_ngrams(
            [
                text if any(map(str.isalpha, text)) else ""
                for text in decode_strings(chunk["text"])
            ]
        )
        (unique_ngrams, ngram_ids), lengths = factorize(ngrams), np.diff(offsets)
        query = NgramQuery(unique_ngrams)
        bits = np.zeros((chunk.num_rows, len(broadcast_models.value)))
        nonempty = lengths > 0
        for column, model in zip(bits.T, broadcast_models.value):
            surprisals = -np.log2(query.probabilities(model))
            column[nonempty] = (
                np.add.reduceat(surprisals.take(ngram_ids), offsets[:-1][nonempty])
                / lengths[nonempty]
            )
        result = chunk.drop_columns("text").append_column("symbols", pa.array(lengths))
        return result.append_column(
            "bits", pa.array(list(bits), pa.list_(pa.float64()))
        )

    return map_chunks(
        texts, score_chunk, f"{passthrough_field}, symbols long, bits array<double>"
    )
