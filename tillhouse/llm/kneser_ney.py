"""Letter n-gram models with interpolated Kneser-Ney smoothing, following Chen and Goodman (1998).

Each n-gram packs four symbols into a 64-bit integer with the last symbol in the lowest bits, so a shift gives its
context and a mask gives its lower-order suffixes.
"""

from collections.abc import Sequence

import numpy as np

from tillhouse.llm.arrays import mix64
from tillhouse.llm.letters import encode_letters

ORDER = 4
SYMBOL_BITS = 16


def extract_letter_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each letter and at the end of each word, and each text's offsets into them."""
    symbols, offsets = encode_letters(texts)
    is_letter = symbols != 0
    positions = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    padded = np.zeros(ORDER + len(positions), ">u2")
    padded[ORDER:] = symbols[positions]
    ngrams = np.ndarray(len(positions) + 1, ">u8", padded, strides=(2,))[1:].astype(
        np.uint64
    )
    offsets = np.searchsorted(positions, offsets)
    starts = offsets[:-1][np.diff(offsets) > 0]
    # Mask out symbols from the previous text. The third n-gram needs no mask: it includes only that text's final zero.
    ngrams[starts] &= _suffix_mask(1)
    ngrams[starts + 1] &= _suffix_mask(2)
    return ngrams, offsets


class HashArray:
    """A numeric lookup table, sorted by key hash and queried by binary search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(hashes := mix64(keys))
        self._hashes = hashes[order]
        self._values = values[order].astype(np.float32)
        self._default = default

    def __len__(self) -> int:
        return len(self._hashes)

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        if not self:
            return np.full(len(hashes), self._default)
        indices = np.minimum(np.searchsorted(self._hashes, hashes), len(self) - 1)
        return np.where(
            self._hashes[indices] == hashes, self._values[indices], self._default
        )


class LetterNgramModel:
    """Discounted n-gram probabilities (`shares`) and context backoff weights (`rests`) for each n-gram order."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray):
        self.shares: dict[int, HashArray] = {}
        self.rests: dict[int, HashArray] = {}
        for order in range(ORDER, 0, -1):
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            contexts, context_ids, num_successors = np.unique(
                ngrams >> SYMBOL_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, counts)
            self.shares[order] = HashArray(
                ngrams, (counts - discount) / totals[context_ids], default=0.0
            )
            self.rests[order] = HashArray(
                contexts, discount * num_successors / totals, default=1.0
            )
            # Lower orders use continuation counts: the number of distinct symbols that precede each n-gram.
            ngrams, counts = np.unique(
                ngrams & _suffix_mask(order - 1), return_counts=True
            )


class NgramQuery:
    """A batch of n-grams, hashed and deduplicated once for lookups in multiple models."""

    def __init__(self, ngrams: np.ndarray):
        suffixes = {
            order: ngrams & _suffix_mask(order) for order in range(1, ORDER + 1)
        }
        self._lookups = {
            order: [
                np.unique(mix64(keys), return_inverse=True)
                for keys in (suffix, suffix >> SYMBOL_BITS)
            ]
            for order, suffix in suffixes.items()
        }

    def probabilities(self, model: LetterNgramModel) -> np.ndarray:
        """Return the probability of each n-gram's last symbol given its context."""
        probs = np.float64(2.0**-SYMBOL_BITS)
        for order, (
            (suffixes, suffix_ids),
            (contexts, context_ids),
        ) in self._lookups.items():
            probs = (
                model.shares[order][suffixes][suffix_ids]
                + model.rests[order][contexts][context_ids] * probs
            )
        return probs


def _suffix_mask(num_symbols: int) -> np.uint64:
    return np.uint64((1 << SYMBOL_BITS * num_symbols) - 1)
