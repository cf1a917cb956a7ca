"""Detect and redact PII using weak supervision.

Regexes generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts the vote
patterns across the corpus. From those counts, expectation-maximisation estimates each labeler's accuracy, and one
logistic classifier per PII type is trained on the resulting labels. Text is processed only by built-in functions and
is never shuffled.
"""

import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    col,
    concat,
    decode,
    encode,
    exp,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from tillhouse.llm.expressions import (
    bind_once,
    doc_id,
    prefix_scan,
    total,
    text_or_empty,
)
from tillhouse.llm.label_model import (
    estimate_accuracies,
    fit_logistic,
    log_odds,
    compute_posteriors,
)
from tillhouse.llm.pii_kinds import (
    COUNTER_CUES,
    PII_TYPES,
    PiiType,
    any_of,
    extract_digits,
)

# Prior accuracy of each labeler, listed in vote order.
LABELERS = {
    "check": 0.95,
    "usual_form": 0.75,
    "known": 0.75,
    "harmless": 0.9,
    "cue": 0.85,
    "counter_cue": 0.9,
}
# Classifier features besides the votes and the intercept: regexes on the preceding context and on the span itself.
CONTEXT_FEATURES = (r"(?:^|\s)\z", r"[:=]\s?[\"']?\z")
VALUE_FEATURES = ("[0-9]", "^.{32}")
# A candidate with no positive vote is assumed not to be PII.
NO_VOTE_PROBABILITY = 0.05
CONTEXT_CHARS = 48

_NUM_FEATURES = 1 + len(CONTEXT_FEATURES) + len(VALUE_FEATURES)
_PII_TYPE_NAMES = [pii_type.name for pii_type in PII_TYPES]
# Java strips a leading BOM when decoding UTF-32, so one is prepended to preserve any BOM in the text itself.
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}".encode("utf-32-be")


@dataclass(frozen=True)
class PiiDetector:
    """A fitted PII model: estimated labeler `accuracies`, and per-type classifier `weights` for votes and features."""

    accuracies: dict[str, float]
    weights: list[list[float]]

    @classmethod
    def fit(cls, docs: DataFrame) -> "PiiDetector":
        """Fit the model on all candidate spans in `docs`. With few or no candidates, the prior accuracies dominate."""
        pattern_counts = (
            docs.select(inline(_find_candidates(text_or_empty())))
            .groupBy("kind", "features")
            .count()
        )
        # Safe to collect: each vote and feature has two or three values, so there are at most 1,536 patterns per type.
        rows = sorted(
            [row.kind, row["count"], *row.features] for row in pattern_counts.collect()
        )
        table = np.array(rows, float).reshape(-1, 2 + len(LABELERS) + _NUM_FEATURES)
        type_ids = table[:, 0]
        counts = table[:, 1]
        features = table[:, 2:]
        votes = table[:, 2:-_NUM_FEATURES]

        accuracies = estimate_accuracies(
            votes, counts, np.array(list(LABELERS.values()))
        )
        labels = np.where(
            (votes > 0).any(axis=1),
            compute_posteriors(votes, accuracies),
            NO_VOTE_PROBABILITY,
        )
        prior = np.concatenate(
            [log_odds(accuracies), [-1], np.zeros(_NUM_FEATURES - 1)]
        )
        type_masks = (type_ids == type_id for type_id in range(len(PII_TYPES)))
        weights = [
            fit_logistic(features[mask], labels[mask], counts[mask], prior).tolist()
            for mask in type_masks
        ]
        return cls(dict(zip(LABELERS, accuracies.tolist())), weights)

    def spans(self, text: Column) -> Column:
        """Return the PII spans in `text`, sorted by position: `kind`, `start`, exclusive `end`, `is_base` and `score`.

        Positions are zero-based code point offsets. Base spans are the leftmost matches of the base types that pass
        validation; all are returned, even where types overlap. The classifier adds candidates no other span covers.
        """

        def score_candidate(candidate: Column) -> Column:
            weights = lit(self.weights)[candidate.kind]
            logit = total(
                zip_with(
                    candidate.features,
                    weights,
                    lambda feature, weight: feature * weight,
                )
            )
            span = struct(
                lit(_PII_TYPE_NAMES)[candidate.kind].alias("kind"),
                *(candidate[name].alias(name) for name in ("start", "end", "is_base")),
                (1 / (1 + exp(-logit))).alias("score"),
            )
            return struct(
                candidate.start, -candidate.end, ~candidate.is_base, span.alias("span")
            )

        def drop_covered(spans: Column, max_ends: Column) -> Column:
            return F.filter(
                spans, lambda span, i: span.is_base | (span.end > max_ends[i])
            )

        sorted_spans = sort_array(
            transform(_find_candidates(text), score_candidate)
        ).span
        accepted = F.filter(
            sorted_spans, lambda span: span.is_base | (span.score > 0.5)
        )
        return bind_once(
            accepted,
            lambda spans: bind_once(
                _running_max_end(spans), lambda max_ends: drop_covered(spans, max_ends)
            ),
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id` and the PII `spans` in its full text.

        A null or empty text has no spans. Ids pass through unchanged, including nulls and duplicates. Other columns
        are ignored, and empty input produces empty output.
        """
        return docs.select(
            doc_id(), explode(array(self.spans(text_or_empty()))).alias("spans")
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Return `docs` with each PII span in `text` replaced by its type, such as [EMAIL]. Null text stays null."""
        text = col("text")

        def mask_spans(spans: Column, max_ends: Column, utf32_bytes: Column) -> Column:
            def slice_text(start: Column, end: Column) -> Column:
                segment = substr(utf32_bytes, 4 * start + 1, 4 * (end - start))
                return decode(concat(lit(_BYTE_ORDER_MARK), segment), "UTF-32")

            def mask_with_prefix(span: Column, i: Column) -> Column:
                masked = concat(
                    slice_text(max_ends[i], span.start),
                    lit("["),
                    upper(span.kind),
                    lit("]"),
                )
                return when(span.end > max_ends[i], masked)

            return concat(
                array_join(transform(spans, mask_with_prefix), ""),
                slice_text(array_max(max_ends), length(text)),
            )

        def redact_text(spans: Column) -> Column:
            # Slicing by code point requires a scan in UTF-8, but not in fixed-width UTF-32.
            inputs = struct(
                _running_max_end(spans).alias("reach"),
                encode(text, "UTF-32").alias("wide"),
            )
            return when(
                size(spans) > 0,
                bind_once(inputs, lambda x: mask_spans(spans, x.reach, x.wide)),
            ).otherwise(text)

        return docs.withColumn(
            "text", bind_once(self.spans(text_or_empty()), redact_text)
        )


def _running_max_end(spans: Column) -> Column:
    """Return, for each sorted span, the maximum `end` of the preceding spans, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans.end), greatest)


def _find_candidates(text: Column) -> Column:
    """Return candidate spans for all PII types: the `kind` index, `start`, `end`, `is_base` and `features`."""
    hints = list(dict.fromkeys(pii_type.hint for pii_type in PII_TYPES))

    def search(has_hint: Column) -> Column:
        by_type = (
            when(has_hint[hints.index(pii_type.hint)], _find_matches(text, pii_type))
            for pii_type in PII_TYPES
        )
        return flatten(F.filter(array(*by_type), lambda matches: matches.isNotNull()))

    return bind_once(array(*map(text.rlike, hints)), search)


def _find_matches(text: Column, pii_type: PiiType) -> Column:
    """Return candidate spans for one PII type.

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def locate(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            value = values[i]
            prefix = right(gaps[i], lit(CONTEXT_CHARS))
            is_candidate = (
                length(extract_digits(value)).between(*pii_type.digits)
                if pii_type.digits
                else lit(True)
            )
            return when(
                is_candidate,
                bind_once(
                    prefix, lambda context: _describe(pii_type, value, context, end)
                ),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return F.filter(
            transform(prefix_scan(lengths, operator.add), build_candidate),
            lambda span: span.isNotNull(),
        )

    def locate_if_matched(values: Column) -> Column:
        return when(
            size(values) > 0,
            bind_once(split(text, pii_type.pattern), lambda gaps: locate(values, gaps)),
        )

    return bind_once(
        regexp_extract_all(text, lit(pii_type.pattern), 0), locate_if_matched
    )


def _describe(pii_type: PiiType, value: Column, context: Column, end: Column) -> Column:
    def matches(text: Column, pattern: str) -> Column:
        return text.rlike(pattern).cast("int")

    def follows_cue(cues: str) -> Column:
        return matches(
            context,
            rf"(?iu)(?<!\p{{L}}){any_of(cues)}(?:\P{{L}}{{1,5}}\p{{L}}+){{0,2}}\P{{L}}{{1,5}}\z",
        )

    is_valid = pii_type.check(value) if pii_type.check else lit(True)
    votes = {
        "check": when(is_valid, 1).otherwise(-1) if pii_type.check else lit(0),
        "usual_form": matches(value, pii_type.usual),
        "known": matches(value, pii_type.known),
        "harmless": -matches(value, pii_type.harmless),
        "cue": follows_cue(pii_type.cues),
        "counter_cue": -follows_cue(COUNTER_CUES),
    }
    features = [matches(context, pattern) for pattern in CONTEXT_FEATURES] + [
        matches(value, pattern) for pattern in VALUE_FEATURES
    ]
    return struct(
        lit(PII_TYPES.index(pii_type)).alias("kind"),
        (end - length(value)).alias("start"),
        end.alias("end"),
        (is_valid if pii_type.base else lit(False)).alias("is_base"),
        array(*(votes[labeler] for labeler in LABELERS), lit(1), *features).alias(
            "features"
        ),
    )
