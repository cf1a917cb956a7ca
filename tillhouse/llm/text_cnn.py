"""A small convolutional text classifier in NumPy, based on Kim, "Convolutional Neural Networks for Sentence
Classification" (2014).

Both whole words and their prefixes are hashed, so unseen forms of a known stem share features. As in Kim's
multichannel model, each word vector has static and trainable channels. The static channels hold each hash bucket's
log odds ratio (`evidence`): how much more often it occurs in positive examples. This lets max pooling select the one
discriminative word in a long text from the first training step, instead of having to find it by chance.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillhouse.llm.arrays import factorize, hash_spans, mix64, find_word_spans
from tillhouse.llm.letters import encode_letters

STEM_LENGTHS = (3, 4, 5, 6, 7)
LOG_ODDS_BUCKETS = 1 << 22
EMBEDDING_BUCKETS = 1 << 17
TRAINED_CHANNELS = 6
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8

# Additive smoothing: each hash bucket starts with a pseudocount of this many average examples.
PRIOR_EXAMPLES = 8
BATCH_SIZE_PER_CLASS = 16
TRAINING_STEPS = 400
FILTER_LEARNING_RATE = 0.02
EMBEDDING_LEARNING_RATE = 0.01

_FIXED_CHANNELS = len(STEM_LENGTHS) + 1
_CHANNELS = _FIXED_CHANNELS + TRAINED_CHANNELS
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# All filters are zero-padded to the maximum filter width.
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _CHANNELS)
    < _CHANNELS * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)


class HashedWords:
    """A tokenized batch: hash `buckets` for each distinct word (one column per channel), and `texts` as word IDs."""

    def __init__(self, texts: Sequence[str]):
        symbols, offsets = encode_letters(texts)
        starts, lengths, counts = find_word_spans(symbols != 0, offsets)
        data = symbols.view(np.uint8)
        hashes, word_ids = factorize(hash_spans(data, 2 * starts, 2 * lengths))
        unique_idx = np.empty(len(hashes), np.int64)
        unique_idx[word_ids] = np.arange(len(word_ids))
        starts, lengths = starts[unique_idx], lengths[unique_idx]
        features = [
            hashes,
            *(
                hash_spans(data, 2 * starts, 2 * np.minimum(lengths, stem_length))
                for stem_length in STEM_LENGTHS
            ),
        ]
        self.buckets = np.array(
            [
                mix64(feature, seed) % LOG_ODDS_BUCKETS
                for seed, feature in enumerate(features)
            ],
            np.int64,
        ).T
        self.texts = np.split(word_ids, np.cumsum(counts))[:-1]


class TextCnn:
    """Binary text classifier with word embeddings, multi-width filters, global max pooling and a logistic output."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        num_filters = len(_FILTER_MASK)
        self.evidence = np.zeros(LOG_ODDS_BUCKETS, np.float16)
        self.embeddings = np.zeros((EMBEDDING_BUCKETS, TRAINED_CHANNELS), np.float32)
        self.filters = (rng.uniform(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK).astype(
            np.float32
        )
        self.filter_biases = np.zeros(num_filters)
        self.outputs = np.full(num_filters, 1 / num_filters)
        self.output_bias = np.zeros(1)

    def fit(
        self,
        negatives: Sequence[str],
        positives: Sequence[str],
        prevalence: float,
        seed: int = 0,
    ) -> np.ndarray:
        """Train on examples of both classes, calibrating for a population whose positive rate is `prevalence`.

        Each example uses leave-one-out log odds, which exclude its own counts. Returns the scores of the negatives
        followed by the positives, computed the same way so that they approximate scores on unseen texts.
        """
        texts_by_class = (negatives, positives)
        prior_log_odds = math.log(prevalence / (1 - prevalence))
        if not (negatives and positives):
            self.output_bias += prior_log_odds
            return np.full(len(negatives) + len(positives), prevalence)
        counts = np.array(
            [_count_examples_per_bucket(texts) for texts in texts_by_class]
        )
        positive_rate = len(positives) / (len(negatives) + len(positives))
        self.evidence = _positive_log_odds(*counts, positive_rate)
        loo_log_odds = [
            _positive_log_odds(counts[0] - 1, counts[1], positive_rate),
            _positive_log_odds(counts[0], counts[1] - 1, positive_rate),
        ]

        rng = np.random.default_rng(seed)
        optimizer = _Adam(
            self.filters, self.filter_biases, self.outputs, self.output_bias
        )
        for step in range(TRAINING_STEPS):
            gradients = []
            for label, texts in enumerate(texts_by_class):
                minibatch = [
                    texts[idx]
                    for idx in rng.integers(len(texts), size=BATCH_SIZE_PER_CLASS)
                ]
                gradients.append(
                    self._learn(HashedWords(minibatch), loo_log_odds[label], label)
                )
            optimizer.descend(
                map(np.add, *gradients),
                FILTER_LEARNING_RATE * (1 - step / TRAINING_STEPS),
            )
        self.output_bias += prior_log_odds
        batches = (
            (batch, log_odds)
            for texts, log_odds in zip(texts_by_class, loo_log_odds)
            for batch in _iter_hashed_batches(texts)
        )
        return np.concatenate(
            [self._forward(words, log_odds)[-1] for words, log_odds in batches]
        )

    def score(self, texts: Sequence[str]) -> np.ndarray:
        """Return the positive-class probability for each text."""
        return self._forward(HashedWords(texts), self.evidence)[-1]

    def _forward(
        self, words: HashedWords, log_odds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the max-pooled window's word IDs, vectors and activation per text and filter, and the text scores."""
        padding_id = len(words.buckets)
        vectors = np.zeros((padding_id + 1, _CHANNELS), np.float32)
        vectors[:-1, :_FIXED_CHANNELS] = log_odds[words.buckets]
        vectors[:-1, _FIXED_CHANNELS:] = self.embeddings.take(
            words.buckets.T % EMBEDDING_BUCKETS, axis=0
        ).sum(axis=0)

        pooled_word_ids = []
        window_offsets = np.arange(_MAX_FILTER_WIDTH)
        padding = np.full(_MAX_FILTER_WIDTH, padding_id)
        for word_ids in words.texts:
            word_ids = np.concatenate([word_ids, padding])
            windows = sliding_window_view(
                vectors.take(word_ids, axis=0).ravel(), _MAX_FILTER_WIDTH * _CHANNELS
            )[::_CHANNELS]
            pooled_word_ids.append(
                word_ids[
                    (self.filters @ windows.copy().T).argmax(axis=1)[:, None]
                    + window_offsets
                ]
            )
        pooled_word_ids = np.array(pooled_word_ids)
        inputs = vectors[pooled_word_ids].reshape(-1, *self.filters.shape)
        pooled = np.maximum((inputs * self.filters).sum(axis=2) + self.filter_biases, 0)
        logits = (pooled * self.outputs).sum(axis=1) + self.output_bias
        return pooled_word_ids, inputs, pooled, np.exp(-np.logaddexp(0, -logits))

    def _learn(
        self, words: HashedWords, log_odds: np.ndarray, label: int
    ) -> list[np.ndarray]:
        """Update the embeddings of the max-pooled words, and return the log-loss gradients for the other weights."""
        pooled_word_ids, inputs, pooled, scores = self._forward(words, log_odds)
        logit_grads = (scores - label) / len(scores)
        conv_grads = np.outer(logit_grads, self.outputs) * (pooled > 0)
        is_word = pooled_word_ids < len(words.buckets)
        word_grads = (conv_grads[:, :, None] * self.filters).reshape(
            *pooled_word_ids.shape, _CHANNELS
        )[is_word][:, _FIXED_CHANNELS:]
        unique_word_ids, inverse_idx = np.unique(
            pooled_word_ids[is_word], return_inverse=True
        )
        embedding_grads = np.array(
            [np.bincount(inverse_idx, channel) for channel in word_grads.T], np.float32
        ).T
        np.subtract.at(
            self.embeddings,
            words.buckets[unique_word_ids] % EMBEDDING_BUCKETS,
            EMBEDDING_LEARNING_RATE * embedding_grads[:, None],
        )
        filter_grads = np.einsum("tf,tfc->fc", conv_grads, inputs) * _FILTER_MASK
        return [
            filter_grads,
            conv_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        ]


class _Adam:
    """Adam optimizer (Kingma and Ba, 2015) with the default decay rates. Updates the weights in place."""

    def __init__(self, *weights: np.ndarray):
        self._weights, self._steps = weights, 0
        self._moments = [np.zeros((2, *array.shape)) for array in weights]

    def descend(self, gradients, learning_rate: float) -> None:
        self._steps += 1
        for weights, (first_moment, second_moment), gradient in zip(
            self._weights, self._moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weights -= (
                learning_rate
                * first_moment
                / (1 - 0.9**self._steps)
                / (np.sqrt(second_moment / (1 - 0.999**self._steps)) + 1e-8)
            )


def _iter_hashed_batches(texts: Sequence[str], batch_size: int = 128):
    return (
        HashedWords(texts[start : start + batch_size])
        for start in range(0, len(texts), batch_size)
    )


def _count_examples_per_bucket(texts: Sequence[str]) -> np.ndarray:
    counts = np.zeros(LOG_ODDS_BUCKETS, np.float32)
    for words in _iter_hashed_batches(texts):
        for word_ids in words.texts:
            counts[words.buckets[word_ids]] += 1
    return counts


def _positive_log_odds(
    negative_counts: np.ndarray, positive_counts: np.ndarray, positive_rate: float
) -> np.ndarray:
    """Return each bucket's smoothed log odds ratio for the positive class, clipped below at zero."""
    ratio = (positive_counts.clip(0) / positive_rate + PRIOR_EXAMPLES) / (
        negative_counts.clip(0) / (1 - positive_rate) + PRIOR_EXAMPLES
    )
    return np.log(ratio.clip(1)).astype(np.float16)
