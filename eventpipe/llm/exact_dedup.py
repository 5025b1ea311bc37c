"""Exact deduplication by block naming (Karp, Miller and Rosenberg, STOC 1972).

Texts are split into fixed-size blocks, which are sorted. Each block's ID (``name``) is the row ID
of its first occurrence in that order. Adjacent IDs are paired and assigned new IDs the same way,
level by level, until each text has a single ID. IDs are equal only if the underlying bytes are, so
unlike hashes they cannot collide. The text is shuffled once; later levels shuffle integer IDs.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from eventpipe.llm.corpus import (
    WHITESPACE_PATTERN,
    content,
    filter_kept_documents,
    text_or_empty,
)
from eventpipe.operators.skew import HotKeys, lookup
from eventpipe.scratch import Workspace, materialize
from eventpipe.session import get_shuffle_partitions

BLOCK_BYTES = 2048

# Matches any run of whitespace except a single space, which is already normalized.
_IRREGULAR_BLANKS = rf"[\x09-\x0D]{WHITESPACE_PATTERN}*|\x20{WHITESPACE_PATTERN}+"


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, ``content``, ``text_sha256`` of the normalized
    text, the group's ``identity``, ``keep_id`` and ``group_size``, and ``kept``. Exactly one row
    per group is kept, even if rows are fully duplicated: one with the lowest ID, nulls last. Null
    and empty texts form one group. ``identity`` values are only comparable within one result.
    """
    with Workspace(docs.sparkSession, "naming") as workspace:
        text_ids = materialize(
            _assign_text_ids(docs, block_bytes, workspace), "identities"
        )
    first_row = F.min(struct(isnull("doc_id"), "doc_id", "row_no"))
    groups = text_ids.groupBy("identity").agg(
        first_row.alias("first"), count("*").alias("group_size")
    )
    groups = materialize(groups.filter("group_size > 1"), "groups")
    return lookup(text_ids, groups, ["identity"], "left").selectExpr(
        "doc_id",
        "content",
        "text_sha256",
        "identity",
        "coalesce(first.doc_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(first.row_no = row_no, true) AS kept",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return the rows that `find_exact_duplicates` marks as kept, unmodified."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def _assign_text_ids(
    docs: DataFrame, block_bytes: int, workspace: Workspace
) -> DataFrame:
    """Assign each row an ``identity``: the level where its text reduces to one ID, and that ID."""
    hot_keys = HotKeys.of(
        docs, ["symbol"], lambda sample: _split_into_blocks(sample, block_bytes)
    )
    blocks = _split_into_blocks(docs, block_bytes).withColumn("hot", hot_keys.matches())
    levels = [_assign_symbol_ids(blocks, bool(hot_keys), workspace)]
    max_blocks = levels[0].agg(F.max("length")).first()[0] or 1
    for _ in range((max_blocks - 1).bit_length()):
        levels.append(_assign_symbol_ids(_pairs(levels[-1]), bool(hot_keys), workspace))

    def build_identity(level: int) -> Column:
        return struct(lit(level).alias("level"), "name").alias("identity")

    first_blocks = levels[0].filter("position = 0")
    text_ids = first_blocks.filter("length = 1").withColumn(
        "identity", build_identity(0)
    )
    if max_blocks > 1:
        root_ids = [
            symbols.filter("length = 1").select("doc", build_identity(level))
            for level, symbols in enumerate(levels[1:], 1)
        ]
        multi_block_ids = lookup(
            first_blocks.filter("length > 1"),
            reduce(DataFrame.union, root_ids),
            ["doc"],
        )
        text_ids = text_ids.unionByName(multi_block_ids)
    return text_ids.select(
        "doc.*", "text_sha256", "identity", col("place").alias("row_no")
    )


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each ``doc`` into blocks (``symbol``) with ``position`` and block count (``length``).

    The hash in ``doc`` only distinguishes rows that share an ID. An empty text has one block.
    """
    normalized = regexp_replace(text_or_empty(), _IRREGULAR_BLANKS, " ").cast("binary")
    texts = docs.select(
        struct("doc_id", content().alias("content")).alias("doc"),
        normalized.alias("bytes"),
    )
    num_blocks_sql = f"int(greatest(ceil(length(bytes) / {block_bytes}), 1))"
    return texts.selectExpr(
        "*", f"explode(sequence(0, {num_blocks_sql} - 1)) AS position"
    ).selectExpr(
        "doc",
        "position",
        f"{num_blocks_sql} AS length",
        "if(position = 0, sha2(bytes, 256), NULL) AS text_sha256",
        f"substring(bytes, position * {block_bytes} + 1, {block_bytes}) AS symbol",
    )


def _pairs(symbol_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing adjacent IDs in texts that still have more than one.

    A trailing unpaired ID is paired with null. A pair is no more frequent than either of its
    elements, so it is a hot key only if both are.
    """
    return (
        symbol_ids.filter("length > 1")
        .groupBy("doc", shiftright("position", 1).alias("pair"))
        .agg(
            expr("shiftright(max(length) + 1, 1) AS length"),
            struct(
                expr("max(name) FILTER (WHERE position % 2 = 0) AS left"),
                expr("max(name) FILTER (WHERE position % 2 = 1) AS right"),
            ).alias("symbol"),
            bool_and("hot").alias("hot"),
        )
        .withColumnRenamed("pair", "position")
    )


def _assign_symbol_ids(
    symbols: DataFrame, has_hot_keys: bool, workspace: Workspace
) -> DataFrame:
    """Replace each ``symbol`` with its ID (``name``) and add a row ID in sort order (``place``).

    ``hot`` symbols are salted across several sorted runs to avoid skew. Each run retains one copy
    of the symbol, and a second pass over those few copies assigns all its runs the same ID.
    """
    num_salts = get_shuffle_partitions(symbols.sparkSession)
    salt = pmod(xxhash64("doc", "position", spark_partition_id()), lit(num_salts))
    # Spark would optimize a constant salt out of the window only, causing a second shuffle.
    partition_cols = ["symbol", "run"] if has_hot_keys else ["symbol"]
    symbol_ids = (
        symbols.withColumn("run", when(col("hot"), salt).otherwise(0))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, "doc", "position")
        .withColumn("place", monotonically_increasing_id())
        .withColumn("name", F.min("place").over(Window.partitionBy(*partition_cols)))
        .withColumn("symbol", expr("if(hot AND place = name, symbol, NULL)"))
        .drop("run")
    )
    if dict(symbols.dtypes)["symbol"] == "binary":
        # Rebalance to avoid small files: these partitions were sized for text, not IDs.
        symbol_ids = symbol_ids.hint("rebalance", "doc")
    symbol_ids = workspace.store(symbol_ids, "names")
    if not has_hot_keys:
        return symbol_ids.drop("symbol")
    canonical_id = F.min("name").over(Window.partitionBy("symbol")).alias("common")
    id_mapping = workspace.store(
        symbol_ids.filter("symbol IS NOT NULL").select("name", canonical_id), "synonyms"
    )
    joined = symbol_ids.drop("symbol").join(id_mapping, "name", "left")
    return joined.withColumn("name", coalesce("common", "name")).drop("common")
