"""Pretrained tokenizers, shipped to the executors as raw file contents."""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import sentencepiece
import tokenizers

_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
# Cap the size because files are broadcast. The largest public vocabularies are about half of this.
_MAX_FILE_BYTES = 64 * 2**20


@dataclass
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""

    suffix: str
    data: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Load a file by absolute path, or by name from ``folder`` (default ``TOKENIZER_DIR``)."""
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in _LIBRARIES:
            raise ValueError(
                f"{name} is not a tokenizer file: {' or '.join(_LIBRARIES)}."
            )
        if path.stat().st_size > _MAX_FILE_BYTES:
            raise ValueError(f"{name} has more than {_MAX_FILE_BYTES} bytes.")
        return cls(path.suffix, path.read_bytes())

    def __reduce__(self):
        return TokenizerFile, (self.suffix, self.data)

    @property
    def version(self) -> str:
        """A hash of the file contents and library version, which together determine the tokens."""
        library = _LIBRARIES[self.suffix]
        library_version = f"{library.__name__} {library.__version__}\n"
        return hashlib.sha256(library_version.encode() + self.data).hexdigest()

    @cached_property
    def engine(self) -> tokenizers.Tokenizer | sentencepiece.SentencePieceProcessor:
        """The underlying tokenizer, with truncation and padding disabled."""
        if self.suffix == ".model":
            return sentencepiece.SentencePieceProcessor(model_proto=self.data)
        tokenizer = tokenizers.Tokenizer.from_buffer(self.data)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def count(self, texts: list[str]) -> list[int]:
        """Count the tokens in each text without adding special tokens."""
        options = {} if self.suffix == ".model" else {"add_special_tokens": False}
        return [len(self.engine.encode(text, **options)) for text in texts]
