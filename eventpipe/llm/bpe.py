"""Byte-level BPE encoding and decoding that matches the output of the tokenizers library.

Texts are pre-tokenized into words, and each worker caches the words it has encoded. A batch's
cache misses are encoded together by `MergeTable`, which proposes and verifies candidate
tokenizations. No shuffle is required.
"""

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce

from eventpipe.llm.corpus import text_or_empty
from eventpipe.llm.merges import MergeTable
from eventpipe.llm.tokenizer_files import TokenizerFile
from eventpipe.llm.word_splitting import (
    BYTE_TO_UNICODE,
    WordSplitter,
    pre_tokenizer_steps,
    spelt_bytes,
)
from eventpipe.llm.workers import make_batch_udf

# About 10 MB.
_WORD_CACHE_SIZE = 300_000


def encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, decode: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids`` and, optionally, the ``decoded`` text.

    No special tokens, truncation or padding are added. Special tokens already in the text map to
    their own ids. Null or empty text produces no ids and decodes to the empty string.
    """
    spark = docs.sparkSession
    if not decode:
        ids = _apply_codec(
            spark, tokenizer, Codec.encode, text_or_empty(), "array<int>"
        )
        return docs.select("doc_id", ids.alias("ids"))
    return_type = "struct<ids: array<int>, decoded: string>"
    round_trip = _apply_codec(
        spark, tokenizer, Codec.round_trip, text_or_empty(), return_type
    )
    return docs.select("doc_id", round_trip.alias("both")).select("doc_id", "both.*")


def decode_documents(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from ``ids``, skipping null and unknown ids."""
    vocab_size = tokenizer.engine.get_vocab_size()
    valid_ids = F.filter(
        coalesce("ids", array()), lambda token: token.between(0, vocab_size - 1)
    )
    text = _apply_codec(
        encoded_df.sparkSession, tokenizer, Codec.decode, valid_ids, "string"
    )
    return encoded_df.select("doc_id", text.alias("text"))


def _apply_codec(
    spark: SparkSession,
    tokenizer: TokenizerFile,
    method,
    column: Column,
    return_type: str,
):
    broadcast_codec = spark.sparkContext.broadcast(Codec(tokenizer))
    return make_batch_udf(
        spark, lambda batch: method(broadcast_codec.value, batch), return_type
    )(column)


class Codec:
    """BPE encoder and decoder, broadcast as arrays so workers never parse the tokenizer file."""

    def __init__(self, tokenizer: TokenizerFile):
        config = json.loads(tokenizer.data) if tokenizer.suffix == ".json" else {}
        model = config.get("model", {})
        decoder = config.get("decoder")
        if (
            model.get("type") != "BPE"
            or any(
                map(
                    model.get, ("dropout", "continuing_subword_prefix", "ignore_merges")
                )
            )
            or pre_tokenizer_steps(config)[-1].get("type") != "ByteLevel"
            or (decoder and decoder["type"] != "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        self.splitter = WordSplitter(config)
        self.table = _build_merge_table(model)
        token_ids = range(tokenizer.engine.get_vocab_size())
        self._spellings = pa.array(
            map(tokenizer.engine.id_to_token, token_ids), pa.string()
        )
        self._restores_bytes = decoder is not None
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = self.splitter.split(texts)
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token ids to text, or to space-separated tokens if no decoder is configured."""
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten()))
        if not self._restores_bytes:
            return pc.binary_join(tokens, " ")
        texts = map(spelt_bytes, pc.binary_join(tokens, "").to_pylist())
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _ids_of(self, unique_words: pa.BinaryArray) -> pa.ListArray:
        if len(self._remembered) > _WORD_CACHE_SIZE:
            self._forget_words()
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["word"], unique_words)
        )
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cache_hits["word"]))
        )
        new_entries = pa.table(
            {"word": cache_misses, "ids": self.table.encode(cache_misses)}
        )
        if len(new_entries):
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries]
            ).combine_chunks()
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, lookup["word"]))
        )

    def _forget_words(self) -> None:
        """Reset the cache to entries not derived from merges: the empty word and special tokens."""
        special_ids = self.splitter.special_ids
        ids = pa.array(
            [[], *([token] for token in special_ids.values())], pa.list_(pa.int32())
        )
        self._remembered = pa.table({"word": [b"", *special_ids], "ids": ids})


def _build_merge_table(model: dict) -> MergeTable:
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return MergeTable(
        [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        within=[vocab[char] for char in BYTE_TO_UNICODE],
        end=[vocab[char + suffix] for char in BYTE_TO_UNICODE],
    )
