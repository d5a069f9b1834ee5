"""Language identification by the cross-entropy of a text under each language's character model.

The full text is lowercased, and each run of characters other than letters and marks is collapsed to
one space. The language with the fewest bits per character is predicted, and the text is rejected if
that value exceeds the language's threshold. Each threshold is calibrated on held-out texts to fall
between the language's own texts and those of other languages, a proxy for unknown languages.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook.llm.arrays import (
    as_lists,
    as_struct,
    ngram_hashes,
    counts_to_offsets,
    concat_ranges,
)
from ratebook.llm.frames import (
    map_texts,
    checkpoint_and_clean_shuffles,
    hash_to_uniform,
    with_struct_fields,
)
from ratebook.llm.kneser_ney import (
    CharacterModel,
    fit_character_model,
    ngram_probabilities,
)
from ratebook.llm.words import iter_text_chunks
from ratebook.operators.ordered import with_preceding_aggregates

UNDETERMINED = "und"
PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)

SPACE = ord(" ")
GRAMS_PER_STEP = 600_000

# Every nth sampled text is held out of training to calibrate the rejection thresholds.
CALIBRATE_EVERY = 5
TARGET_ACCEPTANCE_RATE = 0.995

# Cross-entropy is noisy for short texts, so the threshold is raised by this value / sqrt(length).
SHORT_TEXT_BITS = 6.0


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language character models, median cross-entropies and rejection thresholds."""

    order: int
    languages: list[str]
    models: list[CharacterModel]
    usual: np.ndarray
    limits: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return a struct matching ``PREDICTION_SCHEMA`` for each text."""
        entropies, lengths = _cross_entropies(texts, self.models, self.order)
        valid_indices = np.flatnonzero((lengths > 0) & bool(self.languages))
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        entropy = np.full(len(texts), np.nan)
        rejected = lengths == 0
        if len(valid_indices):
            entropies = entropies[valid_indices]
            lengths = lengths[valid_indices]
            best_model = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            excess = (
                min_entropy
                - self.limits[best_model]
                - SHORT_TEXT_BITS / np.sqrt(lengths)
            )
            posterior = 1 / np.exp2(
                (min_entropy[:, None] - entropies) * lengths[:, None]
            ).sum(axis=1)
            acceptance_weight = (
                1 - np.tanh(3 * excess / (self.limits - self.usual)[best_model])
            ) / 2
            language[valid_indices] = np.array(self.languages, object)[best_model]
            score[valid_indices], entropy[valid_indices] = (
                posterior * acceptance_weight,
                min_entropy,
            )
            rejected[valid_indices] = excess > 0
        return as_struct(
            lang_pred=pa.array(language, pa.string()),
            score=score,
            cross_entropy=pa.array(entropy, mask=np.isnan(entropy)),
            rejected=rejected,
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    order: int = 4,
    max_chars: int = 4_000_000,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Train on the distinct non-null (``text``, ``lang``) pairs whose text contains a letter.

    Each language is trained on a hash-based sample of at most ``max_chars`` characters plus one
    text. More than ``max_languages`` labels is assumed to be a mistake and raises ``ValueError``.
    """
    sample = _sample_per_language(labelled_df, max_chars, max_languages)
    training_df = sample.filter(~F.col("calibrates"))
    partial_counts = training_df.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram binary, n long"
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(counts["lang"].unique().to_pylist())
    models = []
    for language in languages:
        language_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = np.frombuffer(
            b"".join(language_counts["gram"].to_pylist()), np.uint32
        ).reshape(-1, order)
        models.append(fit_character_model(ngrams, language_counts["n"].to_numpy()))
    median_entropies, thresholds = _calibrate(sample, languages, models, order)
    return LanguageIdentifier(order, languages, models, median_entropies, thresholds)


def identify_languages(
    documents: DataFrame, identifier: LanguageIdentifier
) -> DataFrame:
    """Add or overwrite the ``PREDICTION_SCHEMA`` columns, using only ``text``.

    ``lang_pred`` is the best trained language even if the text is ``rejected``, with ties broken
    alphabetically. ``score``, from 0 to 1, is its probability among the trained languages, reduced
    as the cross-entropy nears the threshold. A text that is null or has no letters is ``und``,
    scores 0 and is rejected. With no trained languages, all other texts are also ``und`` but are
    not rejected. Rows are scored independently, and other columns pass through.
    """
    return with_struct_fields(
        documents, map_texts(identifier.predict, PREDICTION_SCHEMA, "text")
    )


def _sample_per_language(
    labelled_df: DataFrame, max_chars: int, max_languages: int
) -> DataFrame:
    """Sample each language and flag held-out texts (never the first) in ``calibrates``."""
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").dropna()
    valid_df = valid_df.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", hash_to_uniform("text")
    )
    # Oversample by 2x, always including the first text, then apply the limit with running sums.
    fraction = F.greatest(2 * max_chars / F.sum(F.length("text")), F.min("draw"))
    fractions = (
        valid_df.groupBy("lang")
        .agg(fraction.alias("share"))
        .limit(max_languages + 1)
        .toArrow()
    )
    if len(fractions) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    with_fractions = valid_df.join(
        F.broadcast(valid_df.sparkSession.createDataFrame(fractions)), "lang"
    )
    ranked = with_preceding_aggregates(
        with_fractions.filter(F.col("draw") <= F.col("share")).distinct(),
        ["lang"],
        ["draw"],
        sums={"n_before": F.lit(1), "chars_before": F.length("text")},
    )
    is_held_out = F.col("n_before") % CALIBRATE_EVERY == CALIBRATE_EVERY - 1
    sample = ranked.filter(F.col("chars_before") < max_chars)
    return checkpoint_and_clean_shuffles(
        sample.select("lang", "text", is_held_out.alias("calibrates"))
    )


def _calibrate(
    sample: DataFrame, languages: list[str], models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's median held-out cross-entropy and its rejection threshold.

    The threshold is at least halfway to the median on other languages' texts, and high enough to
    accept nearly all of its own. A language with no held-out texts falls back to its training texts.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        entropies, _ = _cross_entropies(texts, models, order)
        return as_lists(np.full(len(texts), len(models)), entropies.ravel())

    scored = sample.withColumn(
        "entropies", map_texts(score_texts, "array<double>", "text")
    )
    model_scores = scored.select(
        "lang", "calibrates", F.posexplode("entropies").alias("model", "bits")
    )
    is_model_language = F.col("lang") == F.get(
        F.lit(languages).cast("array<string>"), F.col("model")
    )
    held_out_bits = F.when(is_model_language & F.col("calibrates"), F.col("bits"))
    median_bits = F.coalesce(
        F.median(held_out_bits), F.median(F.when(is_model_language, F.col("bits")))
    )
    other_median_bits = F.coalesce(
        F.median(F.when(~is_model_language, F.round("bits", 2))), 3 * median_bits
    )
    threshold = F.greatest(
        (median_bits + other_median_bits) / 2,
        F.percentile(held_out_bits, TARGET_ACCEPTANCE_RATE),
        median_bits + 0.5,
    )
    calibration = (
        model_scores.groupBy("model")
        .agg(median_bits.alias("usual"), threshold.alias("limit"))
        .toArrow()
    )
    calibration = calibration.sort_by("model")
    return calibration["usual"].to_numpy(), calibration["limit"].to_numpy()


def _to_code_points(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized code points, and each text's start offset and n-gram count.

    Each text is left-padded with spaces as context and ends in a space. A text without letters has
    no n-grams.
    """
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [
        " " * (order - 1) + text.decode(errors="replace") + " " for text in raw_texts
    ]
    starts = counts_to_offsets(np.array([len(text) for text in padded]))[:-1]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    is_present = np.zeros(code_points.max() + 1, bool)
    is_present[code_points] = True
    symbol_map = np.full(len(is_present), SPACE, np.uint32)
    is_letter = np.zeros_like(is_present)
    for code_point in np.flatnonzero(is_present):
        category = unicodedata.category(chr(code_point))[0]
        if category in "LM":
            symbol_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    symbols = symbol_map[code_points]
    keep_mask = symbols != SPACE
    keep_mask[1:] |= symbols[:-1] != SPACE
    keep_mask[concat_ranges(starts, np.full(len(starts), order - 1))] = True
    lengths = np.add.reduceat(keep_mask, starts)
    has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
    return (
        symbols[keep_mask],
        counts_to_offsets(lengths)[:-1],
        (lengths - (order - 1)) * has_letter,
    )


def _iter_ngram_chunks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield bounded chunks as (distinct n-grams, index of each occurrence, count per text)."""
    symbols, text_offsets, counts = _to_code_points(texts, order)
    for chunk_start in range(0, len(symbols), GRAMS_PER_STEP):
        chunk = symbols[chunk_start : chunk_start + GRAMS_PER_STEP + order - 1]
        start, stop = np.clip(
            [text_offsets - chunk_start, text_offsets + counts - chunk_start],
            0,
            GRAMS_PER_STEP,
        )
        positions = concat_ranges(start, stop - start)
        encoded = pa.array(
            ngram_hashes(chunk.astype(np.int64), order)[positions]
        ).dictionary_encode()
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        ngram_starts = np.empty(len(encoded.dictionary), np.intp)
        ngram_starts[ngram_indices] = positions
        yield chunk[
            ngram_starts[:, None] + np.arange(order)
        ], ngram_indices, stop - start


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in iter_text_chunks(texts):
                for ngrams, ngram_indices, _ in _iter_ngram_chunks(texts[chunk], order):
                    columns = {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": pa.array(
                            [row.tobytes() for row in ngrams], pa.binary()
                        ),
                        "n": np.bincount(ngram_indices),
                    }
                    yield pa.record_batch(columns)


def _cross_entropies(
    texts: pa.Array, models: list[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character for each text (rows) and model (columns), and the text lengths."""
    bits = np.zeros((len(models), len(texts)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, ngram_indices, counts in _iter_ngram_chunks(texts, order):
        lengths += counts
        starts = counts_to_offsets(counts)[:-1][counts > 0]
        for model_bits, neg_log_probs in zip(
            bits, -np.log2(ngram_probabilities(models, ngrams))
        ):
            model_bits[counts > 0] += np.add.reduceat(
                neg_log_probs[ngram_indices], starts
            )
    return (bits / np.maximum(lengths, 1)).T, lengths
