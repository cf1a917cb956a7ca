"""Quality filters: count-based rules for short or repetitive text, and distances from per-language references.

Each language's reference is fitted on the corpus itself. It holds the typical distributions of character classes and
of the language's most common words. Symbol noise, all-caps text, menus and keyword lists diverge from at least one.
Only built-in Spark functions are used, and document text is never shuffled.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log2,
    map_values,
    median,
    row_number,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm import text_measures as measures
from tillhouse.llm.expressions import (
    bind_once,
    doc_id,
    total,
    text_or_empty,
    normalize_whitespace,
)
from tillhouse.sources.scratch import materialize

MIN_WORDS = 10
REPEAT_NGRAM_SIZE = 5
MAX_REPEATED_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"

NUM_COMMON_WORDS = 32
MIN_REFERENCE_DOCUMENTS = 5
# References are embedded in the query plan, so their number is capped. Rarer languages use the nearest reference.
MAX_REFERENCES = 256

_BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REFERENCES_SCHEMA = "map<string, struct<lang: string, classes: array<double>, words: array<string>, shares: array<double>>>"


@dataclass(frozen=True)
class Tolerance:
    """The maximum allowed distance between a histogram and its reference distribution.

    Histograms with fewer than `min_count` items are not checked. Otherwise the squared Jensen-Shannon distance may be
    at most `distance**2 + allowance / count`, since short texts have more sampling noise.
    """

    distance: float
    allowance: float
    min_count: int

    def excess(self, distance: Column, count: Column) -> Column:
        """Return the ratio of `distance` to the maximum allowed, or 0 if `count` is below `min_count`."""
        max_distance = sqrt(self.distance**2 + self.allowance / greatest(count, lit(1)))
        return when(count >= self.min_count, distance / max_distance).otherwise(0.0)


CHARACTER_TOLERANCE = Tolerance(distance=0.14, allowance=8, min_count=50)
WORD_TOLERANCE = Tolerance(distance=0.28, allowance=7, min_count=25)


def assess_quality(
    docs: DataFrame, references: dict[str, dict] | None = None
) -> DataFrame:
    """Compute quality metrics on each full text, splitting words on ASCII whitespace. Returns each row's `doc_id` and:

    - `n_words`; `word_chars`, the code points in those words; `n_symbols`; `n_dup_lines`, the non-blank lines that
      duplicate an earlier line; and `n_repeat_words`, the words in 5-grams that occur more than once in the text.
    - `base_failed`: the text has fewer than ten words, or more than 20% of them are repeated.
    - `kept`: the base rules pass, and either both distances are within tolerance or there are no references.
    - `char_distance` and `word_distance` from the reference for `reference_lang`. This is the row's `lang`, falling
      back to the nearest language if `lang` is null, has no reference, or the text is outside its tolerance.

    References are fitted on `docs` unless provided. A null text is treated as empty and fails. Duplicate rows get the
    same result. Ids pass through unchanged, including nulls. Other columns are ignored, and empty input produces
    empty output.
    """
    result_cols = (
        "base_failed",
        "kept",
        "reference_lang",
        "char_distance",
        "word_distance",
    )
    return _apply_quality_checks(docs, doc_id(), references).select(
        col("row").alias("doc_id"), *_BASE_METRICS, *result_cols
    )


def drop_low_quality(
    docs: DataFrame, references: dict[str, dict] | None = None
) -> DataFrame:
    """Filter `docs` to the rows that pass `assess_quality`, preserving all columns."""
    return (
        _apply_quality_checks(docs, struct("*"), references)
        .filter("kept")
        .select("row.*")
    )


def fit_references(docs: DataFrame) -> dict[str, dict]:
    """Fit a reference for each `lang`.

    A reference holds the relative frequencies of the character `classes`, the most common `words`, and the relative
    frequencies (`shares`) of those words and of all other words combined.

    To keep junk and duplicates from skewing a reference, class frequencies are medians and word frequencies are means
    over documents, unweighted by length, and documents are deduplicated by word histogram. A null `lang` is ignored,
    and a language needs at least `MIN_REFERENCE_DOCUMENTS` distinct texts that are long enough to be checked.
    """
    common_words = _find_common_words(docs)
    return _build_references(
        _compute_metrics(docs, doc_id(), common_words), common_words
    )


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the distance (0 to 1) between a histogram and a distribution, or null if the histogram is empty."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(histogram: Column, size: Column) -> Column:
        terms = zip_with(
            histogram,
            shares,
            lambda n, share: kl_term(n / size, share) + kl_term(share, n / size),
        )
        return when(size > 0, sqrt(greatest(total(terms) / 2, lit(0.0))))

    return bind_once(
        counts,
        lambda histogram: bind_once(
            total(histogram), lambda size: compute_distance(histogram, size)
        ),
    )


def _apply_quality_checks(
    docs: DataFrame, row: Column, references: dict[str, dict] | None
) -> DataFrame:
    common_words = (
        _find_common_words(docs)
        if references is None
        else {lang: ref["words"] for lang, ref in references.items()}
    )
    metrics = _compute_metrics(docs, row, common_words)
    references = (
        _build_references(metrics, common_words) if references is None else references
    )
    match = _best_match(from_json(lit(json.dumps(references)), _REFERENCES_SCHEMA))
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return metrics.withColumn("match", explode(array(match))).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & coalesce(col("match.excess") <= 1, lit(True)),
            "reference_lang": col("match.lang"),
            "char_distance": col("match.distances")[0],
            "word_distance": col("match.distances")[1],
        }
    )


def _compute_metrics(
    docs: DataFrame, row: Column, common_words: Mapping[str, list[str]]
) -> DataFrame:
    """Materialize `row` with the base metrics, the `classes` and `uses` histograms, and words `common` in any language.

    This is the expensive pass over the text. Its result is reused for both reference fitting and the quality checks.
    """
    vocabulary = sorted(
        {word for word_list in common_words.values() for word in word_list}
    )
    lang_words = from_json(lit(json.dumps(common_words)), "map<string, array<string>>")[
        col("lang")
    ]

    def build_metrics(text: Column, words: Column, vocab_words: Column) -> Column:
        word_chars = text.chars - (F.size(text.pieces) - 1)
        base_metrics = [
            F.size(words),
            word_chars,
            measures.count_matches(text.marked, SYMBOL_PATTERN),
        ]
        base_metrics += [
            measures.count_duplicate_lines(text_or_empty()),
            measures.count_repeated_words(words, REPEAT_NGRAM_SIZE),
        ]
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(_BASE_METRICS, base_metrics, strict=True)
            ),
            text.chars.alias("chars"),
            measures.class_histogram(text.marked, text.chars, word_chars).alias(
                "classes"
            ),
            measures.word_histogram(vocab_words, lang_words, F.size(words)).alias(
                "uses"
            ),
            array_join(vocab_words, " ").alias("common"),
        )

    def measure_text(text: Column, words: Column) -> Column:
        return bind_once(
            F.filter(words, lambda word: word.isin(vocabulary)),
            lambda vocab_words: build_metrics(text, words, vocab_words),
        )

    parsed_text = struct(
        _split_words().alias("pieces"),
        measures.extract_marked_characters(text_or_empty()).alias("marked"),
        length(text_or_empty()).alias("chars"),
    )
    metrics = bind_once(
        parsed_text,
        lambda text: bind_once(
            array_remove(text.pieces, ""), lambda words: measure_text(text, words)
        ),
    )
    texts = docs.select(row.alias("row"), col("lang").cast("string"), "text")
    return materialize(texts.select("row", "lang", inline(array(metrics))))


def _build_references(
    metrics: DataFrame, common_words: Mapping[str, list[str]]
) -> dict[str, dict]:
    def frequency(histogram_col: str, i: int, total_col: str, scale: int) -> Column:
        return (get(histogram_col, i) / col(total_col)).cast(
            f"decimal({scale + 1},{scale})"
        )

    is_eligible = (
        (col("chars") >= CHARACTER_TOLERANCE.min_count)
        & (col("n_words") > 0)
        & isnotnull("uses")
    )
    deduplicated = (
        metrics.filter(is_eligible)
        .groupBy("lang", "n_words", "uses")
        .agg(F.min("classes").alias("classes"))
    )
    # A small decimal scale limits the state needed for exact medians, and decimal sums are order-independent.
    medians = array(
        *(
            median(frequency("classes", i, "size", 3))
            for i in range(measures.NUM_CLASSES)
        )
    )
    means = array(
        *(
            avg(frequency("uses", i, "n_words", 6)).cast("double")
            for i in range(NUM_COMMON_WORDS + 1)
        )
    )
    by_lang = deduplicated.withColumn("size", total(col("classes"))).groupBy("lang")
    return {
        lang: {
            "lang": lang,
            "classes": _normalise(class_freqs),
            "words": common_words[lang],
            "shares": _normalise(word_freqs),
        }
        for lang, n_docs, class_freqs, word_freqs in sorted(
            by_lang.agg(F.count(lit(1)), medians, means).collect()
        )
        if n_docs >= MIN_REFERENCE_DOCUMENTS
    }


def _best_match(references: Column) -> Column:
    """Return `excess`, `lang` and `distances` for the row's language if within tolerance, else for the nearest one."""

    def compare(reference: Column, word_counts: Column) -> Column:
        def build_match(pair: Column) -> Column:
            char_excess = CHARACTER_TOLERANCE.excess(pair[0], col("chars"))
            excess = greatest(
                char_excess, WORD_TOLERANCE.excess(pair[1], col("n_words"))
            )
            return struct(
                excess.alias("excess"),
                reference.lang.alias("lang"),
                pair.alias("distances"),
            )

        distances = array(
            jensen_shannon_distance(col("classes"), reference.classes),
            jensen_shannon_distance(word_counts, reference.shares),
        )
        return when(isnotnull(reference), bind_once(distances, build_match))

    def find_nearest(vocab_words: Column) -> Column:
        def score_reference(reference: Column) -> Column:
            return compare(
                reference,
                measures.word_histogram(vocab_words, reference.words, col("n_words")),
            )

        return array_min(transform(map_values(references), score_reference))

    lang_match = bind_once(
        references[col("lang")], lambda reference: compare(reference, col("uses"))
    )
    nearest_match = bind_once(array_remove(split("common", " "), ""), find_nearest)
    return bind_once(
        lang_match,
        lambda match: when(match.excess <= 1, match).otherwise(nearest_match),
    )


def _split_words() -> Column:
    return split(normalize_whitespace(text_or_empty()), " ")


def _find_common_words(docs: DataFrame) -> dict[str, list[str]]:
    """Return each language's top words by descending frequency, ranking words that contain a letter first."""
    words = docs.select(
        col("lang").cast("string"), explode(_split_words()).alias("word")
    )
    word_counts = words.filter(isnotnull("lang")).groupBy("lang", "word").count()
    window = Window.partitionBy("lang").orderBy(
        desc(col("word").rlike(r"\p{L}")), desc("count"), "word"
    )
    top_words = word_counts.withColumn("place", row_number().over(window)).filter(
        col("place") <= NUM_COMMON_WORDS
    )
    word_list = sort_array(collect_list(struct("place", "word")))["word"].alias("words")
    languages = (
        top_words.groupBy("lang")
        .agg(word_list, F.sum("count").alias("uses"))
        .orderBy(desc("uses"), "lang")
    )
    return {row.lang: row.words for row in languages.take(MAX_REFERENCES)}


def _normalise(shares: list[float | None]) -> list[float]:
    shares = [share for share in shares if share is not None]
    return [share / (sum(shares) or 1) for share in shares]
