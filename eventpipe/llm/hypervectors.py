"""Hyperdimensional text profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a pseudo-random vector of +1 and -1, seeded by its code point. A trigram vector
binds its letter vectors by rotating each by its position and multiplying them. A profile bundles
trigram vectors by summing them. All summands are integers, so the sums are order-independent.
"""

import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from eventpipe.llm.hashing import mix64

DIMENSIONS = 2048

_LETTERS = 3
_LETTER_BITS = 21
_SPACE = ord(" ")
# These batch limits keep intermediate matrices within tens of megabytes.
_TEXTS_AT_ONCE = 512
_TRIGRAMS_AT_ONCE = 1024
_MAX_SHARED_TRIGRAMS = 8192


def extract_trigrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and packed integer code of every trigram, in order.

    Texts are lowercased and padded with a space at both ends. Each run of characters other than
    Unicode letters and marks becomes a single space.
    """
    padded = [f" {text.lower()} " for text in texts]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), list(map(len, padded))
    )
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    char_map = np.full(code_points.max() + 1, _SPACE, np.int32)
    for code_point in pd.unique(code_points).tolist():
        if unicodedata.category(chr(code_point))[0] in "LM":
            char_map[code_point] = code_point
    code_points = char_map[code_points]

    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (text_indices[1:] != text_indices[:-1])
    keep_mask[0] = True
    code_points = code_points[keep_mask]
    text_indices = text_indices[keep_mask]
    codes = code_points.astype(np.int64)
    for offset in range(1, _LETTERS):
        codes = codes[:-1] << _LETTER_BITS | code_points[offset:]
    in_same_text = text_indices[: len(codes)] == text_indices[_LETTERS - 1 :]
    return text_indices[: len(codes)][in_same_text], codes[in_same_text]


def bundle(codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute one profile per row of trigram counts.

    Trigrams are weighted by the square root of their count, so that neither common words nor
    duplicates dominate.
    """
    weights = np.rint(4 * np.sqrt(counts, dtype=np.float32))
    totals = weights.sum(axis=1, keepdims=True, dtype=np.float64)
    exact_dtype = np.float32 if totals.max(initial=0) < 2**24 else np.float64
    negative_sums = np.zeros((len(counts), DIMENSIONS), exact_dtype)
    for start in range(0, len(codes), _TRIGRAMS_AT_ONCE):
        batch = slice(start, start + _TRIGRAMS_AT_ONCE)
        negative_sums += weights[:, batch] @ trigram_sign_bits(codes[batch]).astype(
            exact_dtype
        )
    return totals - 2 * negative_sums


def trigram_sign_bits(codes: np.ndarray) -> np.ndarray:
    """Return trigram vectors as sign bits (1 for -1, 0 for +1), so multiplication becomes XOR."""
    num_words = DIMENSIONS // 64
    packed_bits = np.zeros((len(codes), num_words), np.uint64)
    for position in range(_LETTERS):
        letters = codes >> (position * _LETTER_BITS) & (2**_LETTER_BITS - 1)
        packed_bits ^= np.roll(
            mix64(letters[:, None] * num_words + np.arange(num_words)), position, axis=1
        )
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


def compute_profiles(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield profiles in batches, with one row per text."""
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        batch = texts[start : start + _TEXTS_AT_ONCE]
        yield from _bundle_profiles(*extract_trigrams(batch), len(batch))


def _bundle_profiles(
    text_indices: np.ndarray, codes: np.ndarray, num_texts: int
) -> Iterator[np.ndarray]:
    """Yield a batch's profiles, recursively halving it if it has too many distinct trigrams."""
    code_indices, unique_codes = pd.factorize(codes, size_hint=_MAX_SHARED_TRIGRAMS)
    if num_texts == 1 or len(unique_codes) <= _MAX_SHARED_TRIGRAMS:
        counts = np.bincount(
            text_indices * len(unique_codes) + code_indices,
            minlength=num_texts * len(unique_codes),
        )
        yield bundle(unique_codes, counts.reshape(num_texts, len(unique_codes)))
        return
    mid = num_texts // 2
    split = np.searchsorted(text_indices, mid)
    yield from _bundle_profiles(text_indices[:split], codes[:split], mid)
    yield from _bundle_profiles(
        text_indices[split:] - mid, codes[split:], num_texts - mid
    )
