"""Small test corpora. All texts, addresses, numbers and insults are synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABEL_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})

# Column names that can collide with the operators' internal columns.
CLASHING_NAMES = [
    *(
        "row",
        "key",
        "content",
        "kept",
        "size",
        "score",
        "label",
        "toxic",
        "quality",
        "node",
    ),
    *(
        "digest",
        "origin",
        "position",
        "before",
        "row_no",
        "pos",
        "col",
        "count",
        "spans",
        "ids",
    ),
    *("stratum", "shard", "virtual_slot", "_text", "_words", "a.b", "with space"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = generate_text(
            rng, rng.randint(0, 1)
        ).split()
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, lang="en", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_numbered_documents(texts) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with nulls in every column, empty and long texts, duplicate IDs and rows."""
    rng = random.Random(1)
    long_text = generate_text(rng, 40_000)
    typical_text = generate_text(rng, 60)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "One",
        "a\xa0b\x1cc",
        "\x00",
        "🌿 手芸 İΣ",
        "1 2 3",
    ]
    texts += [
        long_text,
        long_text,
        f"{long_text} more",
        "x" * 70_000,
        typical_text,
        f"{typical_text} jo@mail.example",
    ]
    return [
        *make_numbered_documents(texts),
        *[make_document(100, typical_text)] * 3,
        *[make_document(101, None)] * 2,
        *[make_document(102, generate_text(rng, 900), source="books")] * 2,
        make_document(103, generate_text(rng, 30)),
        make_document(103, generate_text(rng, 900), lang=None, source=None),
        make_document(None, generate_text(rng, 25)),
        make_document(None, typical_text),
        make_document(None, None, lang=None, source=None),
        make_document(-(2**63), "least"),
        make_document(2**63 - 1, "greatest"),
    ]


def create_documents_df(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def labels(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, LABEL_SCHEMA))


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    extra_cols = {name: lit(name) for name in CLASHING_NAMES}
    return docs_df.withColumns(extra_cols | {"unordered": create_map(lit(1), lit(2))})


def write_corpus(data_dir: Path, doc_rows: list[dict], label_rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(doc_rows, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABEL_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_table_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'")
        return conn.sql(query).to_arrow_table()
