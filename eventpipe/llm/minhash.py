"""Word shingles and their b-bit MinHash signatures (Li and König, WWW 2010)."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import expr

from eventpipe.llm.hashing import mix64

PERMUTATIONS = 256
BITS = 2
SKETCH = "struct<n_shingles: bigint, buckets: array<bigint>, bits: array<bigint>>"

# False negative bounds for a pair exactly at the threshold: the maximum probability of sharing no
# LSH band, and a margin in standard deviations that its estimate undershoots about as rarely.
_BAND_MISS_PROBABILITY = 1e-5
_ESTIMATE_DEVIATIONS = 5

_COLLISION_PROBABILITY = 2**-BITS
_FIELD_SHIFTS = np.arange(0, 64, BITS, dtype=np.uint64)
_SEEDS = mix64(np.arange(PERMUTATIONS))
_MULTIPLIERS = (_SEEDS >> 32).astype(np.uint32) | 1
_SHINGLE_BATCH_SIZE = 1024
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def shingles(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the ASCII-lowercased shingles of ``width`` words. A shorter text is one shingle."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the distinct 64-bit hashes of the text's `shingles`, in ascending order."""
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = word_hashes
    for offset in range(1, min(width, len(words))):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + word_hashes[offset:]
    hashes = np.sort(mix64(hashes))
    return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


@dataclass(frozen=True)
class SimilarityThreshold:
    """Near-duplicate criterion: shingle Jaccard similarity of at least ``min_percent`` percent."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 10 <= self.min_percent <= 100:
            raise ValueError(
                "Shingles need a word, and the threshold is from 10 to 100 percent."
            )

    @property
    def band_rows(self) -> int:
        """Rows per LSH band, maximized to cut false positives within the false negative bound."""
        threshold = self.min_percent / 100
        return max(
            rows
            for rows in range(1, PERMUTATIONS + 1)
            if (1 - threshold**rows) ** (PERMUTATIONS // rows) <= _BAND_MISS_PROBABILITY
        )

    def sketch(self, texts: pa.Array) -> list[tuple]:
        """Compute a `SKETCH` for each text.

        LSH buckets use the full MinHash values, while ``bits`` packs only their lowest bits.
        """
        shingle_sets = [
            shingle_hashes(text, self.shingle_words) for text in texts.to_pylist()
        ]
        signatures = mix64(np.stack(list(map(_min_hashes, shingle_sets))) + _SEEDS)
        rows = self.band_rows
        bands = signatures[:, : PERMUTATIONS // rows * rows].reshape(
            len(shingle_sets), -1, rows
        )
        fields = (signatures % 2**BITS).reshape(
            len(shingle_sets), -1, len(_FIELD_SHIFTS)
        ) << _FIELD_SHIFTS
        buckets = bands.sum(axis=2).view(np.int64)
        bits = fields.sum(axis=2).view(np.int64)
        return list(zip(map(len, shingle_sets), buckets, bits))

    def is_plausible(self, left_col: str, right_col: str) -> Column:
        """Check whether two signature columns meet the threshold, allowing for estimation error."""
        threshold = self.min_percent / 100
        match_rate = _COLLISION_PROBABILITY + (1 - _COLLISION_PROBABILITY) * threshold
        stddev = math.sqrt(match_rate * (1 - match_rate) / PERMUTATIONS) / (
            1 - _COLLISION_PROBABILITY
        )
        return (
            estimate_jaccard(left_col, right_col)
            >= threshold - _ESTIMATE_DEVIATIONS * stddev
        )

    def is_reached[Count: (int, Column)](
        self, overlap: Count, left_size: Count, right_size: Count
    ):
        """Check whether the set sizes and their overlap meet the Jaccard similarity threshold."""
        return 100 * overlap >= self.min_percent * (left_size + right_size - overlap)


def estimate_jaccard(left_col: str, right_col: str) -> Column:
    """Estimate Jaccard similarity from two signature columns, correcting for random collisions."""
    low_bit_mask = sum(1 << int(shift) for shift in _FIELD_SHIFTS)

    def build_mismatch_count_sql(word_index: int) -> str:
        xor_sql = f"{left_col}[{word_index}] ^ {right_col}[{word_index}]"
        any_bit_sql = " | ".join(
            f"shiftrightunsigned({xor_sql}, {bit})" for bit in range(BITS)
        )
        return f"bit_count(({any_bit_sql}) & {low_bit_mask}L)"

    word_indices = range(PERMUTATIONS // len(_FIELD_SHIFTS))
    match_rate = (
        1 - expr(" + ".join(map(build_mismatch_count_sql, word_indices))) / PERMUTATIONS
    )
    return (match_rate - _COLLISION_PROBABILITY) / (1 - _COLLISION_PROBABILITY)


def _min_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the minimum hash per permutation. Each multiplies the low 32 bits by an odd number."""
    signature = np.full(PERMUTATIONS, np.iinfo(np.uint32).max, np.uint32)
    low_bits = hashes.astype(np.uint32) | 1
    for start in range(0, len(low_bits), _SHINGLE_BATCH_SIZE):
        permuted = low_bits[start : start + _SHINGLE_BATCH_SIZE, None] * _MULTIPLIERS
        np.minimum(signature, permuted.min(axis=0), out=signature)
    return signature
