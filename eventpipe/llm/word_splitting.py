"""Pre-tokenisation for byte-level BPE: split texts into the words within which merges apply."""

import json
import re
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Byte-level vocabularies map printable bytes to themselves and the rest, in order, to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CODE_POINT_TO_BYTE = dict(enumerate(_NON_PRINTABLE_BYTES, 0x100))
_BYTE_TO_CODE_POINT = {
    byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
}
BYTE_TO_UNICODE = [chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)]

# Latin letters and common punctuation, which are stable across Unicode versions. The dotted capital
# I is excluded because libraries lowercase it differently.
_FAST_PATH_CODE_POINTS = [
    0x09,
    0x0A,
    0x0D,
    *range(0x20, 0x7F),
    *range(0xA0, 0x250),
    *range(0x2010, 0x2028),
]
FAST_PATH_CHARACTERS = "".join(map(chr, _FAST_PATH_CODE_POINTS)).replace("İ", "")

# This byte never occurs in UTF-8, so a special token prefixed with it cannot collide with a word.
_SPECIAL_TOKEN_MARKER = b"\xff"
_EMPTY_MODEL_CONFIG = {
    "added_tokens": [],
    "model": {"type": "BPE", "vocab": {}, "merges": []},
}
_WORD_LIST_TYPE = pa.list_(pa.binary())


class WordSplitter:
    """Splits texts into UTF-8 encoded words. Special tokens are emitted as keys of ``special_ids``.

    The library's normaliser and pre-tokeniser define the words. If a probe shows that they reduce
    to lowercasing and a single regex on `FAST_PATH_CHARACTERS`, texts made up of those characters
    take a much faster Arrow path.
    """

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        if any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError("Special tokens must match literally.")
        token_ids = {token["content"]: token["id"] for token in added_tokens}
        self.special_ids = {
            _SPECIAL_TOKEN_MARKER + token.encode(): token_ids[token]
            for token in token_ids
        }
        longest_first = sorted(token_ids, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._unusual = "|".join(
            [
                f"[^{_escape_regex(FAST_PATH_CHARACTERS)}]",
                *map(_escape_regex, token_ids),
            ]
        )
        self._library = Tokenizer.from_str(json.dumps(config | _EMPTY_MODEL_CONFIG))
        self._pattern = pre_tokenizer_steps(config)[0].get("pattern", {}).get("Regex")
        self.has_quick_way = bool(self._pattern) and self._pattern_suffices()

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words, some of which may be empty."""
        if not self.has_quick_way:
            return self._by_library(texts)
        needs_fallback = pc.match_substring_regex(texts, self._unusual).to_numpy(
            zero_copy_only=False
        )
        parts = [
            self._by_pattern(texts.filter(~needs_fallback)),
            self._by_library(texts.filter(needs_fallback)),
        ]
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(needs_fallback, kind="stable"))
        )

    def _pattern_suffices(self) -> bool:
        probe = f"{FAST_PATH_CHARACTERS} {' '.join(FAST_PATH_CHARACTERS)} {'a'.join(FAST_PATH_CHARACTERS)} They'LL've  it's"
        # Arrow does not support some regex features, such as lookahead.
        with suppress(pa.ArrowInvalid):
            words = self._by_pattern(pa.array([probe]))[0].as_py()
            return list(filter(None, words)) == list(self._words(probe))
        return False

    def _by_pattern(self, texts: pa.Array) -> pa.ListArray:
        lowercased = pc.utf8_lower(
            pc.replace_substring(texts, "\N{NO-BREAK SPACE}", " ")
        )
        delimited = pc.replace_substring_regex(lowercased, self._pattern, r"\0 ")
        return pc.ascii_split_whitespace(delimited).cast(_WORD_LIST_TYPE)

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [list(self._words(text)) for text in texts.to_pylist()], _WORD_LIST_TYPE
        )

    def _words(self, text: str) -> Iterator[bytes]:
        normalizer = self._library.normalizer
        pre_tokenize = self._library.pre_tokenizer.pre_tokenize_str
        for index, segment in enumerate(self._specials.split(text)):
            if index % 2:
                yield _SPECIAL_TOKEN_MARKER + segment.encode()
            else:
                words = pre_tokenize(
                    normalizer.normalize_str(segment) if normalizer else segment
                )
                yield from (spelt_bytes(word) for word, _ in words)


def pre_tokenizer_steps(config: dict) -> list[dict]:
    """Return the config of each pre-tokeniser step, or a single empty step if there are none."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return pre_tokenizer.get("pretokenizers") or [pre_tokenizer]


def spelt_bytes(spelling: str) -> bytes:
    """Decode a string in the byte-level alphabet to raw bytes."""
    return spelling.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _escape_regex(text: str) -> str:
    """Escape the text so that it matches literally in an Arrow regular expression."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
