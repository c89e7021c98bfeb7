"""Word tokenization and dense feature extraction for the toxicity classifier."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from opinionflow.llm.arrays import sizes_to_offsets, array_from_bytes, flatten_bytes

# Trees break ties between features by order, so the first feature is one that is not diluted in long texts.
FEATURES = """
    distinct_certain_words certain_density strongest_evidence evidence_density likely_density words
    second_person_density second_person_proximity capital_rate shouted_word_rate punctuation_rate exclamation_rate
    obfuscation_rate obfuscated_hits
""".split()
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine euch
    tu toi ton tes vous votre vos
    tú tus usted ustedes
""".split()
# Digits and symbols used in place of letters (leetspeak).
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}
LETTER_SEPARATORS = ".-_"
REPEATED_LETTERS = "|".join(3 * letter for letter in string.ascii_lowercase)
OBFUSCATED = rf"\pL[013457@$*._-]+\pL|^[013457@$]\pL{{3}}|{REPEATED_LETTERS}"


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


IS_WORD_BYTE = _byte_lookup_table(string.ascii_letters + string.digits + "@$*") | (
    np.arange(256) >= 0x80
)
IS_SPACER = _byte_lookup_table(LETTER_SEPARATORS)
IS_PUNCTUATION = _byte_lookup_table(string.punctuation)


@dataclass(frozen=True)
class Lexicon:
    """Words associated with toxicity, each with an `evidence` score and a statistical significance flag (`certain`)."""

    words: list[str]
    evidence: list[float]
    certain: list[bool]

    @cached_property
    def table(self) -> pa.RecordBatch:
        schema = pa.schema(
            {"word": pa.string(), "evidence": pa.float64(), "certain": pa.bool_()}
        )
        return pa.record_batch([self.words, self.evidence, self.certain], schema=schema)


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that belong to words, including separators between single letters (w.o.r.d)."""
    in_word = IS_WORD_BYTE[data]
    # These are the UTF-8 prefixes of Latin-1 symbols and Unicode general punctuation.
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    is_single_char = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    gaps = np.flatnonzero(is_single_char[:-2] & is_single_char[2:]) + 1
    in_word[gaps] = IS_SPACER[data[gaps]]
    return in_word


def _deobfuscate(words: pa.Array) -> pa.Array:
    for symbol, replacement in {
        **LOOKALIKES,
        **dict.fromkeys(LETTER_SEPARATORS, ""),
    }.items():
        words = pc.replace_substring(words, symbol, replacement)
    return words


class Words:
    """The words of valid UTF-8 texts. Word i occurs in text `text_of[i]` and is spelled `spellings[spelling_of[i]]`.

    For each spelling, `plain` is the lowercased, deobfuscated form and `obfuscated` flags whether it was obfuscated.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        in_word = _word_byte_mask(self.data)
        starts, ends = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
        encoded = array_from_bytes(
            self.data[in_word], sizes_to_offsets(ends - starts), pa.string()
        ).dictionary_encode()
        self.spellings = encoded.dictionary
        self.spelling_of = encoded.indices.to_numpy()
        self.per_text = np.diff(np.searchsorted(starts, self.bounds))
        self.text_of = np.repeat(np.arange(len(texts)), self.per_text)
        lowercase = pc.utf8_lower(self.spellings)
        self.obfuscated = pc.match_substring_regex(lowercase, OBFUSCATED)
        self.plain = pc.replace_with_mask(
            lowercase, self.obfuscated, _deobfuscate(lowercase.filter(self.obfuscated))
        )

    def where(self, spelling_mask: pa.BooleanArray) -> np.ndarray:
        """Return the indices of the words whose spelling is selected by the mask. Nulls are treated as false."""
        return np.flatnonzero(
            spelling_mask.fill_null(False).to_numpy(zero_copy_only=False)[
                self.spelling_of
            ]
        )

    def total(
        self, word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        """Count the given words per text, or sum their `weights` if provided."""
        return np.bincount(self.text_of[word_indices], weights, len(self.per_text))

    def once_per_text(
        self, word_indices: np.ndarray, spelling_keys: np.ndarray
    ) -> np.ndarray:
        """Deduplicate the given words by text and spelling key."""
        keys = (
            self.text_of[word_indices] << 32
            | spelling_keys[self.spelling_of[word_indices]]
        )
        order = np.argsort(keys)
        return word_indices[order[np.diff(keys[order], prepend=-1) > 0]]

    def byte_rate(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(byte_mask), self.bounds)
        ) / np.diff(self.bounds)


def _pronoun_proximity(
    words: Words, hits: np.ndarray, pronouns: np.ndarray
) -> np.ndarray:
    """Return each lexicon hit's inverse word distance to the nearest pronoun in its text, or 0 if there is none."""
    if not len(pronouns):
        return np.zeros(len(hits))
    neighbours = pronouns.take(
        np.searchsorted(pronouns, hits) + np.array([[-1], [0]]), mode="clip"
    )
    return (
        (words.text_of[neighbours] == words.text_of[hits])
        / np.maximum(abs(neighbours - hits), 1)
    ).max(axis=0)


def extract_dense_features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Return one row of FEATURES per text, computed over the full text. Null or empty texts get all zeros."""
    words = Words(texts)
    lexicon_indices = pc.index_in(words.plain, lexicon.table["word"])
    is_certain, evidence = (
        lexicon.table[name].take(lexicon_indices) for name in ("certain", "evidence")
    )
    hits = words.where(lexicon_indices.is_valid())
    certain_hits = words.where(is_certain)
    pronouns = words.where(pc.is_in(words.plain, pa.array(SECOND_PERSON)))
    obfuscated = words.where(words.obfuscated)
    word_counts = np.maximum(words.per_text, 1)
    weights = evidence.fill_null(0).to_numpy()[words.spelling_of[hits]]
    max_evidence = np.zeros(len(texts))
    np.maximum.at(max_evidence, words.text_of[hits], weights)
    columns = {
        "certain_density": words.total(certain_hits) / word_counts,
        "distinct_certain_words": words.total(
            words.once_per_text(certain_hits, lexicon_indices.fill_null(0).to_numpy())
        ),
        "strongest_evidence": max_evidence,
        "evidence_density": words.total(hits, weights) / word_counts,
        "likely_density": words.total(hits) / word_counts,
        "words": words.per_text,
        "second_person_density": words.total(pronouns) / word_counts,
        "second_person_proximity": words.total(
            hits, _pronoun_proximity(words, hits, pronouns)
        ),
        "capital_rate": words.byte_rate(
            (words.data >= ord("A")) & (words.data <= ord("Z"))
        ),
        "shouted_word_rate": words.total(words.where(pc.utf8_is_upper(words.spellings)))
        / word_counts,
        "punctuation_rate": words.byte_rate(IS_PUNCTUATION[words.data]),
        "exclamation_rate": words.byte_rate(
            (words.data == ord("!")) | (words.data == ord("?"))
        ),
        "obfuscation_rate": words.total(obfuscated) / word_counts,
        "obfuscated_hits": words.total(
            np.intersect1d(hits, obfuscated, assume_unique=True)
        ),
    }
    return np.column_stack([columns[name] for name in FEATURES])
