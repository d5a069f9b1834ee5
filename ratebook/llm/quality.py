"""Filter documents by quality using heuristic rules and a trusted-versus-raw likelihood ratio.

The score follows Xie et al., "Data Selection for Language Models via Importance Resampling"
(NeurIPS 2023): a log-likelihood ratio between two multinomials over hashed unigrams and bigrams.
Here it is divided by the number of n-grams and compared with a fixed threshold, with no sampling.
Tokenization preserves case and runs of symbols, since both often indicate low-quality text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.arrays import as_struct, changes, hash_pair, ngram_hashes
from ratebook.llm.frames import (
    bounded_sample,
    map_texts,
    hash_to_uniform,
    with_struct_fields,
)
from ratebook.llm.words import (
    WHITE_SPACE,
    WORD_AND_SYMBOL_BYTE_CLASSES,
    Words,
    split_words,
    iter_text_chunks,
)
from ratebook.scratch import materialize

N_FEATURES = 2**16

# Additive smoothing to downweight rare features, applied at the scale of the trusted sample.
PSEUDO_COUNT = 2.0

# Fraction of trusted texts held out of training to calibrate the threshold.
CALIBRATION_SHARE = 0.25

# The characters counted by ``n_symbols``, and the n-gram size for ``n_repeat_words``.
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

QUALITY_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    score double"""


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log ratios of trusted to raw probability, and the minimum passing score."""

    log_ratios: np.ndarray
    threshold: float


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_labels: int = 50_000
) -> QualityModel:
    """Fit log ratios from trusted and corpus-wide feature counts, then calibrate the threshold.

    ``labels`` has ``doc_id`` and the boolean ``trusted``, false for known low-quality documents.
    Rows with nulls are ignored, and conflicting labels resolve to false. At most ``max_labels``
    are sampled by hash. Without trusted text, every score is 0 and the model rejects nothing.
    """
    doc_labels = labels.select("doc_id", "trusted").dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.min("trusted").alias("trusted"))
    is_train = F.col("trusted") & (hash_to_uniform("doc_id") >= CALIBRATION_SHARE)
    sample = bounded_sample(doc_labels, max_labels, "doc_id").withColumn(
        "trains", is_train
    )
    sample = F.broadcast(materialize(sample))
    texts = documents.select("doc_id", "text")

    flagged_texts = texts.join(sample, "doc_id", "left").select("text", "trains")
    partial_counts = flagged_texts.mapInArrow(
        _count_features, "feature long, raw long, trusted long"
    )
    counts = partial_counts.groupBy("feature").sum("raw", "trusted").toArrow()
    raw_counts, trusted_counts = np.zeros((2, N_FEATURES))
    raw_counts[counts[0].to_numpy()], trusted_counts[counts[0].to_numpy()] = (
        counts[1],
        counts[2],
    )
    expected_counts = raw_counts * trusted_counts.sum() / max(raw_counts.sum(), 1)
    log_ratios = np.log(
        (trusted_counts + PSEUDO_COUNT) / (expected_counts + PSEUDO_COUNT)
    )

    holdout = texts.join(sample.filter(~F.col("trains")), "doc_id")
    scored = score_quality(holdout, QualityModel(log_ratios, -math.inf))
    scores = scored.filter("kept").select("score", "trusted").toArrow()
    threshold = find_best_threshold(
        scores["score"].to_numpy(), scores["trusted"].to_numpy()
    )
    return QualityModel(log_ratios, threshold)


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the ``QUALITY_METRICS_SCHEMA`` columns, ``base_failed`` and ``kept`` for each full text.

    - ``word_chars``: the number of code points in words.
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words covered by trigrams that repeat within the text.
    - ``base_failed``: whether the text has too few words or too many repeated words.
    - ``kept``: whether it passes those rules and its ``score`` is at least the model's threshold.

    All metrics are 0 for null or empty text. Rows are scored independently. Input columns are
    preserved unless an output column has the same name.
    """
    compute_metrics = partial(_compute_metrics, log_ratios=model.log_ratios)
    scored = with_struct_fields(
        documents, map_texts(compute_metrics, QUALITY_METRICS_SCHEMA, "text")
    )
    n_words = F.col("n_words")
    fails_rules = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    passes_filter = ~fails_rules & (F.col("score") >= model.threshold)
    return scored.withColumns({"base_failed": fails_rules, "kept": passes_filter})


def find_best_threshold(scores: np.ndarray, is_trusted: np.ndarray) -> float:
    """Return the midpoint between adjacent scores that minimizes misclassifications.

    Ties go to the widest gap. If no split is better than accepting everything, such as when there
    are no negative examples, the threshold is the minimum trusted score minus the range of trusted
    scores. That fallback is capped at 0, where a text is equally likely under both distributions.
    """
    if not is_trusted.any():
        return -math.inf
    order = np.argsort(scores)
    scores = scores[order]
    is_trusted = is_trusted[order]
    gaps = np.diff(scores)
    gains = np.cumsum(np.where(is_trusted, -1, 1))[:-1] * (gaps > 0)
    if gains.max(initial=0) <= 0:
        return min(0.0, float(scores[is_trusted].min() - np.ptp(scores[is_trusted])))
    best_split = np.lexsort((gaps, gains))[-1]
    return float(scores[best_split] + gaps[best_split] / 2)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed feature index and source text index of every unigram and bigram."""
    tokens = split_words(texts, WORD_AND_SYMBOL_BYTE_CLASSES)
    hashes = tokens.hashes()
    bigram_starts = tokens.windows(2)
    features = np.append(hashes, ngram_hashes(hashes, 2)[bigram_starts]) & (
        N_FEATURES - 1
    )
    return features, np.append(tokens.text, tokens.text[bigram_starts])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw_counts, trusted_counts = np.zeros((2, N_FEATURES), np.int64)
    for batch in batches:
        is_train = batch["trains"].fill_null(False).to_numpy(zero_copy_only=False)
        for chunk in iter_text_chunks(batch["text"]):
            features, text_indices = _extract_features(batch["text"][chunk])
            raw_counts += np.bincount(features, minlength=N_FEATURES)
            trusted_counts += np.bincount(
                features[is_train[chunk][text_indices]], minlength=N_FEATURES
            )
    seen = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {"feature": seen, "raw": raw_counts[seen], "trusted": trusted_counts[seen]}
    )


def _compute_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.StructArray:
    features, text_indices = _extract_features(texts)
    n_features = np.bincount(text_indices, minlength=len(texts))
    words = split_words(texts)
    word_bytes = words.sum_by_text(np.arange(len(words.text)), words.stop - words.start)
    return as_struct(
        n_words=words.counts,
        word_chars=word_bytes - _count_bytes(words, CONTINUATION_BYTES),
        n_symbols=_count_bytes(words, SYMBOLS),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        score=np.bincount(text_indices, log_ratios[features], len(texts))
        / np.maximum(n_features, 1),
    )


def _count_bytes(words: Words, byte_values: bytes) -> np.ndarray:
    """Count the bytes in each text that are in ``byte_values``."""
    mask = words.data.translate(bytes(byte in byte_values for byte in range(256)))
    return np.diff(
        np.searchsorted(np.flatnonzero(np.frombuffer(mask, bool)), words.text_offsets)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.not_equal(pc.ascii_trim(lines, WHITE_SPACE.decode()), "")
    text_indices = (
        lines_by_text.value_parent_indices()
        .filter(has_word)
        .to_numpy()
        .astype(np.int64)
    )
    line_codes = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    sorted_keys = np.sort(text_indices << 32 | line_codes)
    return np.bincount(sorted_keys[~changes(sorted_keys)] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    windows = words.windows(REPEAT_WINDOW)
    hashes = ngram_hashes(words.code.astype(np.int64), REPEAT_WINDOW)[windows]
    keys = hash_pair(hashes, words.text[windows])
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(keys, pa.array(sorted_keys[~changes(sorted_keys)])).to_numpy(
        zero_copy_only=False
    )
    first, last = words.covered(windows[is_repeated], REPEAT_WINDOW)
    return words.sum_by_text(first, last - first + 1)
