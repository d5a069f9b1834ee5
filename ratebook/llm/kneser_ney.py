"""Character language models with interpolated Kneser-Ney smoothing, stored as sorted hash arrays.

The estimates follow Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). N-grams are rows of code points, with the predicted character last.
"""

from dataclasses import dataclass

import numpy as np

from ratebook.llm.arrays import hash_pair

N_CODE_POINTS = 0x110000


def _hash_rows(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.ones(len(ngrams), np.int64)
    for column in ngrams.T:
        hashes = hash_pair(hashes, column.astype(np.int64))
    return hashes


@dataclass(frozen=True)
class _SortedLookupTable:
    """A lookup table that uses binary search over sorted 64-bit keys."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights per order, unigrams first."""

    masses: list[_SortedLookupTable]
    backoffs: list[_SortedLookupTable]


def fit_character_model(ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
    """Estimate a model from distinct n-grams of the highest order and their counts."""
    masses, backoffs = [], []
    while ngrams.shape[1]:
        n_singletons = (counts == 1).sum()
        n_doubletons = (counts == 2).sum()
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9
        )
        contexts, context_indices = np.unique(
            _hash_rows(ngrams[:, :-1]), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        keys = _hash_rows(ngrams)
        sort_indices = np.argsort(keys)
        masses.append(
            _SortedLookupTable(
                keys[sort_indices],
                ((counts - discount) / totals[context_indices])[sort_indices],
            )
        )
        backoffs.append(
            _SortedLookupTable(
                contexts, discount * np.bincount(context_indices) / totals
            )
        )
        # Lower orders use continuation counts: the number of distinct preceding characters.
        suffixes = ngrams[:, 1:]
        _, first_indices, counts = np.unique(
            _hash_rows(suffixes), return_index=True, return_counts=True
        )
        ngrams = suffixes[first_indices]
    return CharacterModel(masses[::-1], backoffs[::-1])


def ngram_probabilities(models: list[CharacterModel], ngrams: np.ndarray) -> np.ndarray:
    """Return P(last character | context) for each n-gram, with one row per model."""
    probabilities = np.full((len(models), len(ngrams)), 1 / N_CODE_POINTS)
    for level in range(ngrams.shape[1]):
        suffixes = ngrams[:, -level - 1 :]
        keys, key_indices = np.unique(_hash_rows(suffixes), return_inverse=True)
        contexts, context_indices = np.unique(
            _hash_rows(suffixes[:, :-1]), return_inverse=True
        )
        for row, model in zip(probabilities, models):
            row *= model.backoffs[level].get(contexts, 1.0)[context_indices]
            row += model.masses[level].get(keys, 0.0)[key_indices]
    return probabilities
