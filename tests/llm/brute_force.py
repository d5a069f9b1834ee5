"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words, length):
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


def min_reachable_nodes(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    neighbours, components = defaultdict(list), {}
    for src, dst in edges:
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def make_shingles(text, length):
    words = words_of((text or "").encode().lower().decode())
    return frozenset(word_ngrams(words, min(length, len(words))) if words else ())


def jaccard_similarities(sets, threshold_pct):
    """Return the Jaccard similarity of each ID pair at or above ``threshold_pct`` percent."""
    similarities = {}
    for (left_id, left), (right_id, right) in combinations(sorted(sets.items()), 2):
        if left and 100 * min(len(left), len(right)) >= threshold_pct * max(
            len(left), len(right)
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                similarities[left_id, right_id] = overlap / (
                    len(left) + len(right) - overlap
                )
    return similarities


def remove_duplicate_spans(texts, length):
    """Return each document's words, excluding those in an n-gram seen under a lower ID."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = words_of(text)
        ngrams, duplicate_end, deduplicated[doc_id] = word_ngrams(words, length), 0, []
        for position, word in enumerate(words):
            if position < len(ngrams) and ngrams[position] in seen:
                duplicate_end = position + length
            if position >= duplicate_end:
                deduplicated[doc_id].append(word)
        seen.update(ngrams)
    return deduplicated


def compute_text_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len({start + offset for start in repeat_starts for offset in range(3)}),
    )


def find_similar_pairs(rows, threshold):
    """Return ID pairs with the same label and dimension and cosine similarity >= ``threshold``."""
    groups, pairs = defaultdict(list), set()
    for vec_id, vector, label in rows:
        if label is not None and vector and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                groups[label, len(vector)].append((vec_id, vector))
    for members in groups.values():
        ids, matrix = zip(*members)
        matrix = np.array(matrix, np.float32).astype(float)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        match_indices = np.argwhere(np.triu(matrix @ matrix.T >= threshold, 1))
        pairs |= {(ids[i], ids[j]) for i, j in match_indices}
    return pairs
