"""Byte-pair encoding (BPE) by speculative tokenization and verification.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is the encoding
of its own text (van Antwerpen and Neubeck, 2024). A cheap greedy tokenization can therefore be
verified pairwise, vectorized over all words, and only words that fail need step-by-step merging.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Greedy tokenization restarts at this byte interval, which bounds the steps for very long words.
_GUESS_BYTES = 1024
# Vectorized merging takes one step per byte of the longest word, so words longer than this are
# merged individually.
_SHORT_WORD_BYTES = 128
_NO_TOKEN = -1


class MergeTable:
    """BPE merge rules, as ``(left, right, result)`` in rank order, and byte-to-token mappings.

    ``within`` maps bytes inside a word and ``end`` maps word-final bytes. They may be identical.
    """

    def __init__(
        self,
        merges: Sequence[tuple[int, int, int]],
        within: Sequence[int],
        end: Sequence[int],
    ):
        left, right, result = np.array(merges, np.int64).reshape(-1, 3).T
        self._within = np.array(within)
        self._end = np.array(end)
        self._size = vocab_size = int(max(*within, *end, result.max(initial=0))) + 1
        self._rank, self._left, self._right = np.full((3, vocab_size), _NO_TOKEN)
        ranks = np.arange(len(merges))
        self._rank[result], self._left[result], self._right[result] = ranks, left, right
        inputs_defined = np.maximum(self._rank[left], self._rank[right]) < ranks
        if not (inputs_defined & (self._rank[result] == ranks)).all():
            raise ValueError(
                "Each token must come from one merge, after those of its parts."
            )
        self._pairs = pd.Index(left * vocab_size + right)
        self._results = result
        self._plant_trie(merges, self.stay_apart(left, right, ranks))

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Return the token IDs of each word. Words must be non-empty."""
        lengths = pc.binary_length(words).to_numpy()
        word_offsets = np.append(0, np.cumsum(lengths))
        word_ids = np.repeat(np.arange(len(words)), lengths)
        text_bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = self._within[text_bytes]
        symbols[word_offsets[1:] - 1] = self._end[text_bytes[word_offsets[1:] - 1]]

        tokens = self._guess(symbols, word_offsets)
        starts = np.flatnonzero(tokens != _NO_TOKEN)
        pair_indices = np.flatnonzero(np.diff(word_ids[starts]) == 0)
        left = starts[pair_indices]
        right = starts[pair_indices + 1]
        rank_limits = np.full(len(pair_indices), len(self._pairs))
        invalid_word_ids = word_ids[
            left[~self.stay_apart(tokens[left], tokens[right], rank_limits)]
        ]
        invalid_mask = np.isin(word_ids, invalid_word_ids, kind="table")
        tokens[invalid_mask] = self.merge_words(
            symbols[invalid_mask], word_ids[invalid_mask]
        )

        starts = np.flatnonzero(tokens != _NO_TOKEN)
        token_offsets = np.searchsorted(starts, word_offsets)
        return pa.ListArray.from_arrays(token_offsets, tokens[starts].astype(np.int32))

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limits: np.ndarray
    ) -> np.ndarray:
        """Return, per token pair, whether no merge below its rank limit crosses the boundary.

        Merges are undone in reverse order. At each step, the two tokens at the boundary must not
        have a merge that takes priority over the one just undone.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while pending.size:
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            would_merge = (boundary_rank >= 0) & (boundary_rank < rank_limits)
            is_valid[pending[would_merge]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so a boundary merge precedes one on its right.
            rank_limits = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            is_active = ~would_merge & (np.maximum(left_rank, right_rank) >= 0)
            pending, left, right, rank_limits = (
                array[is_active] for array in (pending, left, right, rank_limits)
            )
        return is_valid

    def merge_words(self, symbols: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Apply `merge` to a batch of words, filling unused positions with ``_NO_TOKEN``.

        ``word_ids`` maps each symbol to its word and must be sorted in ascending order. Each
        iteration applies the next merge to every unfinished short word.
        """
        merged = symbols.copy()
        word_offsets = np.flatnonzero(np.diff(word_ids, prepend=-1, append=-1))
        lengths = np.diff(word_offsets)
        for word_index in np.flatnonzero(lengths > _SHORT_WORD_BYTES):
            word_view = merged[word_offsets[word_index] : word_offsets[word_index + 1]]
            tokens = self.merge(word_view.tolist())
            word_view[: len(tokens)], word_view[len(tokens) :] = tokens, _NO_TOKEN

        positions = np.flatnonzero(np.repeat(lengths <= _SHORT_WORD_BYTES, lengths))
        while count := len(positions):
            tokens = merged[positions]
            active_word_ids = word_ids[positions]
            ranks = self._pairs.get_indexer(tokens[:-1] * self._size + tokens[1:])
            candidates = np.flatnonzero(
                (ranks >= 0) & (active_word_ids[:-1] == active_word_ids[1:])
            )
            group_starts = np.flatnonzero(
                np.diff(active_word_ids[candidates], prepend=-1)
            )
            rank, index = np.divmod(
                np.minimum.reduceat(
                    ranks[candidates] * count + candidates, group_starts
                ),
                count,
            )
            merged[positions[index]], merged[positions[index + 1]] = (
                self._results[rank],
                _NO_TOKEN,
            )
            is_active = np.isin(active_word_ids, active_word_ids[index], kind="table")
            is_active[index + 1] = False
            positions = positions[is_active]
        return merged

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply merges to one word in rank order, breaking ties left to right, in O(n log n)."""
        merges = self._merges
        tokens = [*symbols, _NO_TOKEN]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(tokens) + 1))
        heap = [
            (*merges[pair], pos)
            for pos, pair in enumerate(pairwise(symbols))
            if pair in merges
        ]
        heapq.heapify(heap)
        while heap:
            rank, result, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if merges.get((tokens[pos], tokens[right_pos])) != (rank, result):
                continue
            tokens[pos], tokens[right_pos] = result, _NO_TOKEN
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for first, second in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merge := merges.get((tokens[first], tokens[second])):
                    heapq.heappush(heap, (*merge, first))
        return [token for token in tokens if token != _NO_TOKEN]

    @cached_property
    def _merges(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Mapping from each token pair to its merge rank and resulting token."""
        pairs = (divmod(pair, self._size) for pair in self._pairs.tolist())
        return dict(zip(pairs, enumerate(self._results.tolist())))

    def _plant_trie(
        self, merges: Sequence[tuple[int, int, int]], reachable: np.ndarray
    ) -> None:
        """Build a trie of tokens that are the encoding of their own text. Node 0 is the root."""
        expansions = {
            token: [token] for token in [*self._within.tolist(), *self._end.tolist()]
        }
        for (left, right, result), is_reachable in zip(merges, reachable):
            if is_reachable and left in expansions and right in expansions:
                expansions[result] = expansions[left] + expansions[right]
        children, token_by_node = {}, {}
        for token, symbols in expansions.items():
            node = 0
            for symbol in symbols:
                node = children.setdefault(
                    node * self._size + symbol, len(children) + 1
                )
            token_by_node[node] = token
        self._edges = pd.Index(list(children))
        self._token_at = np.full(len(children) + 1, _NO_TOKEN)
        self._token_at[list(token_by_node)] = list(token_by_node.values())

    def _guess(self, symbols: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Tokenize all words by greedy longest match, storing each token at its start offset."""
        tokens = np.full(len(symbols), _NO_TOKEN)
        boundaries = np.union1d(word_offsets, np.arange(0, len(symbols), _GUESS_BYTES))
        starts, ends = boundaries[:-1], boundaries[1:]
        while starts.size:
            match_ends = np.empty_like(starts)
            pending = np.arange(len(starts))
            node = np.zeros_like(starts)
            pos = starts
            while pending.size:
                node = self._edges.get_indexer(node * self._size + symbols[pos]) + 1
                pos = pos + 1
                is_token = self._token_at[node] != _NO_TOKEN
                tokens[starts[pending[is_token]]] = self._token_at[node[is_token]]
                match_ends[pending[is_token]] = pos[is_token]
                is_active = (node > 0) & (pos < ends[pending])
                pending = pending[is_active]
                node = node[is_active]
                pos = pos[is_active]
            starts = match_ends[match_ends < ends]
            ends = ends[match_ends < ends]
        return tokens
