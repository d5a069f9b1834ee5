"""Charset detection for non-UTF-8 bodies, based on byte bigram frequencies.

A *profile* gives the probability of each bigram containing a high byte, for one language and
charset. It is derived from the language's alphabet, so a charset needs no training examples. Two
Spark passes over the corpus refine the model: one counts characters in the UTF-8 bodies, and the
other counts confidently detected charsets, which serve as priors for bodies with little evidence.
"""

import codecs
import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook.functions.charsets import decode_body, is_utf8, ungarble
from ratebook.models.alphabets import ASCII_LETTERS, LANGUAGES, Language

# Candidate charsets. If several decode to the same text, the first is reported.
CHARSETS = (
    "utf-8",
    *dict.fromkeys(name for lang in LANGUAGES.values() for name in lang.charsets),
)
BOM_CHARSETS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}

# How often one character class (rows) precedes another (columns). The classes are lowercase or
# caseless letters, uppercase letters, and everything else.
ADJACENCY_PROBABILITIES = np.array(
    [[0.6, 0.0003, 0.15], [0.025, 0.03, 0.008], [0.125, 0.033, 0.06]]
)
# Word separators, most frequent first.
SEPARATORS = " <>,.\n0123456789:;-()\"'&/%\r\t?!"

# Mixture weights: ASCII letters in Latin scripts, ASCII letters in other scripts, symbols among
# separators, corpus letter frequencies, and characters from outside the language.
LATIN_SHARE = 0.9
LOAN_SHARE = 0.002
SIGN_SHARE = 0.03
CORPUS_SHARE = 0.3
FOREIGN_SHARE = 0.003
# Smoothing term: the fraction of bigrams treated as random noise.
NOISE_PROBABILITY = 1e-4

# Bigrams are not independent, so beyond this count evidence grows only with the square root.
INDEPENDENT_PAIRS = 24
# Minimum confidence for a body to count towards its charset's prior.
CONFIDENCE_THRESHOLD = 0.95
BYTES_PER_STEP = 256 * 1024


def compute_character_frequencies(bodies: DataFrame) -> dict[str, float]:
    """Return the relative frequency of each non-ASCII character in the UTF-8 bodies.

    Each character is counted once per body, so a few long pages cannot dominate. The collected
    result is bounded by the number of Unicode characters.
    """
    text = decode_body(F.col("payload"))
    characters = F.regexp_extract_all(
        F.coalesce(ungarble(text), text), F.lit(r"[^\x00-\x7f]"), 0
    )
    counts = dict(
        bodies.filter(is_utf8(F.col("payload")))
        .select(F.explode(F.array_distinct(characters)).alias("character"))
        .groupBy("character")
        .count()
        .collect()
    )
    total = sum(counts.values())
    return {character: count / total for character, count in counts.items()}


def count_charsets(
    bodies: DataFrame, char_freqs: Mapping[str, float]
) -> dict[str, int]:
    """Count the non-UTF-8 bodies detected as each charset with high confidence."""
    detect_udf = F.arrow_udf(
        _build_profiles(char_freqs, {}).guess, "charset string, confidence double"
    )
    detected = bodies.filter(~is_utf8(F.col("payload"))).select(
        detect_udf("payload").alias("guess")
    )
    is_confident = F.col("guess.confidence") >= CONFIDENCE_THRESHOLD
    return dict(
        detected.groupBy("guess.charset").agg(F.count_if(is_confident)).collect()
    )


def detect_charsets(
    bodies: DataFrame,
    char_freqs: Mapping[str, float],
    counts: Mapping[str, int] | None = None,
) -> DataFrame:
    """Replace each ``payload`` with its ``charset``, a ``confidence`` and the decoded ``html``.

    ``char_freqs`` and ``counts`` come from :func:`compute_character_frequencies` and
    :func:`count_charsets` on these or similar bodies; without counts, the priors are uniform. The
    confidence is the probability that the decoded text is correct, relative to other charsets and
    to non-text data. Valid UTF-8 gets a confidence of 1 and never leaves the JVM.
    """
    profiles = _build_profiles(char_freqs, counts or {})

    @F.arrow_udf("charset string, confidence double, html string")
    def decode(payloads: pa.Array) -> pa.Array:
        charsets, confidences = profiles.guess(payloads).flatten()
        texts = [
            body and body.removeprefix(codecs.BOM_UTF8).decode(charset, "replace")
            for body, charset in zip(payloads.to_pylist(), charsets.to_pylist())
        ]
        fields = [charsets, confidences, pa.array(texts, pa.string())]
        names = ["charset", "confidence", "html"]
        return pa.StructArray.from_arrays(fields, names, mask=payloads.is_null())

    def get_detected_field(name: str, utf8_default: Column) -> Column:
        return F.coalesce(f"guess.{name}", utf8_default).alias(name)

    payload = F.col("payload")
    return bodies.withColumn(
        "guess", decode(F.when(~is_utf8(payload), payload))
    ).select(
        *bodies.drop("payload").columns,
        get_detected_field("charset", F.lit("utf-8")),
        get_detected_field("confidence", F.lit(1.0)),
        get_detected_field("html", decode_body(payload)),
    )


@dataclass(frozen=True)
class _Profiles:
    """All language and charset profiles, stored as arrays for vectorized scoring.

    Attributes:
        scores: log-likelihood ratio against random bytes, per bigram (rows) and profile.
        priors: each profile's prior probability, in the column of its charset.
        differs: for two charsets and a high byte, whether they may decode it differently.
    """

    scores: np.ndarray
    priors: np.ndarray
    differs: np.ndarray

    def guess(self, payloads: pa.Array) -> pa.Array:
        """Return the most likely ``charset`` and its ``confidence`` for each payload."""
        bodies = payloads.cast(pa.binary()).fill_null(b"")
        chunk_ids = (
            np.cumsum(pc.binary_length(bodies).to_numpy() + 1024) // BYTES_PER_STEP
        )
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        chunk_results = map(self._guess_step, map(bodies.slice, starts, lengths))
        charset_ids, confidence = map(np.concatenate, zip(*chunk_results))
        charset = pa.array(CHARSETS).take(charset_ids)
        for bom, name in BOM_CHARSETS.items():
            has_bom = pc.starts_with(bodies, bom)
            charset = pc.if_else(has_bom, name, charset)
            confidence = pc.if_else(has_bom, 1.0, confidence)
        return pa.StructArray.from_arrays(
            [charset, confidence], ["charset", "confidence"]
        )

    def _guess_step(self, bodies: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        padded = pc.binary_join_element_wise(b" ", bodies, b"")
        byte_rows = np.repeat(np.arange(len(bodies)), pc.binary_length(padded))
        data = np.frombuffer(padded.buffers()[2], np.uint8, len(byte_rows))
        offsets = np.flatnonzero(
            (data[:-1] | data[1:] >= 0x80) & (byte_rows[:-1] == byte_rows[1:])
        )
        keys = (byte_rows[offsets] * 256 + data[offsets]) * 256 + data[offsets + 1]
        keys, counts = np.unique(keys, return_counts=True)
        bigram_rows, bigrams = np.divmod(keys, 256 * 256)

        # Halve the weights because each byte is in two bigrams, and log-scale the counts because
        # repeated words add little information.
        weights = (1 + np.log(counts, dtype=np.float32)) / 2
        scored_rows, starts = np.unique(bigram_rows, return_index=True)
        evidence = np.zeros((len(bodies), len(self.priors)))
        evidence[scored_rows] = np.add.reduceat(
            self.scores[bigrams] * weights[:, None], starts
        )
        n_bigrams = np.bincount(bigram_rows, minlength=len(bodies))
        evidence /= np.sqrt(np.maximum(n_bigrams / INDEPENDENT_PAIRS, 1))[:, None]

        max_evidence = np.maximum(evidence.max(axis=1), 0)
        odds = np.exp(evidence - max_evidence[:, None]) @ self.priors
        has_byte = np.zeros((len(bodies), 256), np.float32)
        has_byte[byte_rows, data] = 1
        same_decoding = np.tensordot(has_byte[:, 0x80:], self.differs, (1, 2)) == 0
        support = (same_decoding * odds[:, None]).sum(axis=2)
        non_text_odds = np.exp(-max_evidence) / len(CHARSETS)
        return support.argmax(axis=1), support.max(axis=1) / (
            odds.sum(axis=1) + non_text_odds
        )


def _build_profiles(
    char_freqs: Mapping[str, float], counts: Mapping[str, int]
) -> _Profiles:
    profile_keys = [
        (lang, name)
        for lang in LANGUAGES.values()
        for name in ("utf-8", *lang.charsets)
    ]
    scores = np.column_stack([_pair_scores(*key, char_freqs) for key in profile_keys])
    charset_mask = np.array(
        [[charset == name for name in CHARSETS] for _, charset in profile_keys]
    )
    priors = (
        charset_mask
        / charset_mask.sum(axis=0)
        * [1 + counts.get(name, 0) for name in CHARSETS]
    )
    code_points = np.array(
        [[ord(char) for char in _decode_high_bytes(name)] for name in CHARSETS]
    )
    differs = (code_points[:, None] != code_points) | (
        code_points == ord("\N{REPLACEMENT CHARACTER}")
    )
    differs[np.diag_indices(len(CHARSETS))] = False
    return _Profiles(scores, priors / priors.sum(), differs.astype(np.float32))


def _decode_high_bytes(charset: str) -> list[str]:
    return [bytes([byte]).decode(charset, "replace") for byte in range(0x80, 0x100)]


@cache
def _common_letters(language: Language) -> str:
    pairs = (
        bytes([first, second])
        for first in language.everyday
        for second in range(0x40, 0xFF)
    )
    texts = (pair.decode(language.charsets[0], "replace") for pair in pairs)
    return "".join(filter(str.isalpha, texts))


def _weights_by_rank(characters: str) -> dict[str, float]:
    return {character: 1 / (rank + 4) for rank, character in enumerate(characters)}


def _mix_frequencies(*components: tuple[float, Mapping[str, float]]) -> Counter:
    """Sum frequency distributions, normalizing each to its share of the mixture."""
    mixture = Counter()
    for share, weights in components:
        total = sum(weights.values())
        mixture.update(
            {character: share * weight / total for character, weight in weights.items()}
        )
    return mixture


def _frequencies_by_class(
    language: Language, charset: str, char_freqs: Mapping[str, float]
) -> list[Counter]:
    """Return character frequencies within each class: lowercase, uppercase and other."""
    printable = [
        char
        for char in _decode_high_bytes(charset)
        if unicodedata.category(char)[0] != "C"
    ]
    foreign = dict.fromkeys(
        (char for char in printable if char.isalpha() and not char.isupper()), 1
    )
    foreign_symbols = dict.fromkeys(
        (char for char in printable if not char.isalpha()), 1
    )
    common = dict.fromkeys(_common_letters(language), 1)

    native = _mix_frequencies((0.4, _weights_by_rank(language.letters)), (0.6, common))
    observed = {letter: char_freqs[letter] for letter in native if letter in char_freqs}
    # Weight the corpus frequencies by how much of the language's alphabet the corpus covers.
    coverage = sum(native[letter] for letter in observed) / (native.total() or 1)
    native = _mix_frequencies(
        (1, native), (CORPUS_SHARE * coverage**0.5, observed), (FOREIGN_SHARE, foreign)
    )
    ascii_share = (
        LOAN_SHARE if not language.is_latin else LATIN_SHARE if language.letters else 1
    )
    lowercase = _mix_frequencies(
        (ascii_share, _weights_by_rank(ASCII_LETTERS)), (1 - ascii_share, native)
    )
    uppercase = Counter(
        {char.upper(): lowercase[char] for char in lowercase if len(char.upper()) == 1}
    )
    symbols = _mix_frequencies(
        (1, _weights_by_rank(language.signs)), (10 * FOREIGN_SHARE, foreign_symbols)
    )
    others = _mix_frequencies(
        (1, _weights_by_rank(SEPARATORS)), (1 if common else SIGN_SHARE, symbols)
    )
    return [lowercase, uppercase, others]


def _pair_scores(
    language: Language, charset: str, char_freqs: Mapping[str, float]
) -> np.ndarray:
    """Compute one column of ``_Profiles.scores`` from bigrams within and between characters."""
    within_char, (first_byte, last_byte) = np.zeros((256, 256)), np.zeros(
        (2, len(ADJACENCY_PROBABILITIES), 256)
    )
    char_classes = zip(
        _frequencies_by_class(language, charset, char_freqs),
        ADJACENCY_PROBABILITIES.sum(axis=1),
    )
    for class_idx, (frequencies, class_share) in enumerate(char_classes):
        for character, frequency in frequencies.items():
            if encoded := character.encode(charset, "ignore"):
                first_byte[class_idx, encoded[0]] += frequency
                last_byte[class_idx, encoded[-1]] += frequency
                for bigram in zip(encoded, encoded[1:]):
                    within_char[bigram] += frequency * class_share
    probs = within_char + last_byte.T @ ADJACENCY_PROBABILITIES @ first_byte
    probs[:0x80, :0x80] = 0
    n_bigrams = probs.size - 0x80 * 0x80
    return np.log(
        probs * n_bigrams / probs.sum() + NOISE_PROBABILITY, dtype=np.float32
    ).ravel()
