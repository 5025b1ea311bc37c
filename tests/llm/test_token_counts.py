import pyarrow.parquet as pq
import pytest
import sentencepiece
import tokenizers

from eventpipe.llm import queries
from eventpipe.llm.token_counts import count_tokens
from eventpipe.llm.tokenizer_files import TokenizerFile
from tests.llm.corpora import (
    create_documents_df,
    make_numbered_documents,
    read_table_rows,
)
from tests.support import assert_same_rows, collect_tuples


@pytest.fixture
def pieces(tokenizer_dir) -> TokenizerFile:
    return TokenizerFile.load(queries.COUNTING_TOKENIZER, tokenizer_dir)


def collect_token_counts(spark, texts, tokenizer, cache_dir) -> list[int]:
    counts_df = count_tokens(
        create_documents_df(spark, make_numbered_documents(texts)),
        tokenizer,
        str(cache_dir),
    )
    return [n_tokens for _, _, n_tokens in sorted(collect_tuples(counts_df))]


def test_token_counts_match_sentencepiece(spark, any_corpus, tokenizer_dir):
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        f"{tokenizer_dir}/{queries.COUNTING_TOKENIZER}"
    )
    expected = []
    for row in read_table_rows(any_corpus):
        text = row["text"] or ""
        n_tokens = len(reference_tokenizer.encode(text))
        expected.append((row["doc_id"], len(text.encode()), n_tokens, n_tokens > 4096))
    assert_same_rows(queries.token_counts(spark, any_corpus), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_only_distinct_cache_misses_are_encoded_and_appended(spark, pieces, tmp_path):
    initial_counts = collect_token_counts(
        spark, ["a <s> text"] * 50 + [None, ""], pieces, tmp_path
    )
    assert len(pq.read_table(tmp_path)) == 2
    cache_files = set(tmp_path.rglob("*.parquet"))

    assert (
        collect_token_counts(spark, ["a <s> text"], pieces, tmp_path)
        == initial_counts[:1]
    )
    assert set(tmp_path.rglob("*.parquet")) == cache_files
    collect_token_counts(spark, ["a <s> text", "a  <s> text"], pieces, tmp_path)
    assert len(pq.read_table(tmp_path)) == 3
    assert cache_files < set(tmp_path.rglob("*.parquet"))


def test_cache_hit_returns_one_row_despite_duplicate_entries(spark, pieces, tmp_path):
    collect_token_counts(spark, ["some text"], pieces, tmp_path / "true")
    (table_path,) = (tmp_path / "true").iterdir()
    # Use a sentinel count that no tokenizer would produce, so it can only come from the cache.
    altered_df = spark.read.parquet(str(table_path)).selectExpr(
        "digest", "777L AS n_tokens"
    )
    altered_df.union(altered_df).write.parquet(
        str(tmp_path / "altered" / table_path.name)
    )
    assert collect_token_counts(spark, ["some text"], pieces, tmp_path / "altered") == [
        777
    ]


def test_cache_is_isolated_per_tokenizer(spark, pieces, tokenizer_dir, tmp_path):
    text = "Größenwahn <|endoftext|> 12345"
    filename = "byte_bpe_50k.json"
    expected = len(
        tokenizers.Tokenizer.from_file(f"{tokenizer_dir}/{filename}").encode(text)
    )
    assert collect_token_counts(spark, [text], pieces, tmp_path) != [expected]
    assert collect_token_counts(
        spark, [text], TokenizerFile.load(filename), tmp_path
    ) == [expected]


def test_rejects_non_tokenizer_file(tokenizer_dir):
    with pytest.raises(ValueError, match="not a tokenizer file"):
        TokenizerFile.load("README.md", tokenizer_dir)
