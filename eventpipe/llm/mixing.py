"""Mix sources to target weights with exact word counts.

Each source is sorted pseudo-randomly and sampled, over multiple epochs if needed, until its word
budget is met. A prefix sum over that order locates the cutoff. Only document sizes are sorted: the
cutoff is a threshold on the sort key, so the texts can be filtered without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    format_string,
    greatest,
    least,
    length,
    lit,
    posexplode,
    regexp_substr,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from eventpipe.llm.corpus import (
    WHITESPACE_PATTERN,
    NON_WHITESPACE_PATTERN,
    text_or_empty,
    with_row_struct,
    word_count,
)
from eventpipe.llm.prefix_sums import with_row_id, with_prefix_sum
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace, materialize

MAX_EPOCHS = 3


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0
) -> Column:
    """Build a weight column from a source-to-weight mapping. A None key matches the null source."""
    weight = lit(default)
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), value).otherwise(weight)
    return weight


def round_robin_weights(*weights: float) -> Column:
    """Assign weights round-robin to the sources in code point order, with nulls last."""
    rank = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(weights))[rank % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the words to sample per row for a mix of ``share`` times the corpus word count.

    The budget is split across sources by ``weight``, an expression over ``source``; null counts as
    a source. Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to
    the others. Sources without a positive weight and documents without words contribute nothing.

    Returns ``doc_id``, ``source``, ``size`` in words, the ``source_size`` and its ``target``, and
    ``taken``, which sums to the rounded target. The order depends only on the seed, id and text,
    so reruns are deterministic. Duplicate rows count as separate documents.
    """
    sizes = docs.select(
        "doc_id", "source", word_count().alias("size"), _key(seed).alias("key")
    )
    with Workspace(docs.sparkSession, "mixing") as workspace:
        sizes = workspace.store(with_row_id(sizes), "sizes").withColumn(
            "origin", _source_join_key()
        )
        budgets = materialize(
            _compute_source_budgets(sizes, weight, share, max_epochs), "budgets"
        )
        cumulative_sizes = with_prefix_sum(sizes, "source", ["key"], col("size"))
        plan = lookup(cumulative_sizes, budgets, ["origin"], keys_like=sizes)
    return plan.selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "epochs * size + least(greatest(remainder - before, 0), size) AS taken",
        "key",
        "epochs",
        "remainder - before AS words_left",
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    share: float = 1,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix from `plan_mix`, emitting each row once per epoch that includes it.

    At most one output row per source is truncated to fit the word budget. Its ``n_chars`` is
    updated if that column exists. All other rows are unchanged.
    """
    cutoffs = materialize(
        _find_cutoff_keys(plan_mix(docs, weight, share, max_epochs, seed)), "cuts"
    )
    non_blank_docs = docs.filter(text_or_empty().rlike(NON_WHITESPACE_PATTERN))
    keyed_docs = with_row_struct(
        non_blank_docs, origin=_source_join_key(), key=_key(seed)
    )
    keyed_docs = lookup(
        keyed_docs,
        cutoffs,
        ["origin"],
        keys_like=docs.select(_source_join_key().alias("origin")),
    )
    if not cutoffs.filter("tied").isEmpty():
        keyed_docs = _allocate_remaining_words(
            keyed_docs, expr("tied AND key = cut_key")
        )

    is_at_cutoff = col("key") == col("cut_key")
    in_partial_epoch = (col("key") < col("cut_key")) | (
        is_at_cutoff & (col("words_left") > 0)
    )
    n_copies = (col("epochs") + in_partial_epoch.cast("int")).cast("int")
    exploded_docs = keyed_docs.select("*", posexplode(array_repeat(lit(0), n_copies)))
    needs_truncation = is_at_cutoff & expr("pos = epochs AND words_left < cut_size")
    truncated_row = _truncate_to_words(
        col("words_left"), dict(docs.dtypes).get("n_chars")
    )
    row = when(needs_truncation, truncated_row).otherwise(col("row"))
    return exploded_docs.select(row.alias("row")).select("row.*")


def _key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def _source_join_key() -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct("source")


def _compute_source_budgets(
    sizes: DataFrame, weight: Column, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target as full ``epochs`` plus a ``remainder`` in words.

    Sources are exhausted in order of capacity per unit weight. For each source, assume all earlier
    ones are exhausted and split the remaining budget to get a candidate rate of words per unit
    weight. No candidate exceeds the true rate and one equals it, so the maximum is correct. The
    unpartitioned windows only process one row per source.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    capacity = col("source_size") * max_epochs
    exhaustion_order = Window.orderBy(
        try_divide(capacity, "weight").asc_nulls_last(), "source"
    )
    full_window = exhaustion_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = exhaustion_order.rowsBetween(Window.unboundedPreceding, -1)
    total_budget = F.sum("source_size").over(full_window) * share
    remaining_words = total_budget - zeroifnull(F.sum(capacity).over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    rate = when(col("weight") > 0, try_divide(remaining_words, remaining_weight))
    max_rate = coalesce(F.max("rate").over(full_window), lit(0.0))
    return (
        sources.withColumn("rate", rate)
        .withColumn("target", least(capacity.cast("double"), max_rate * col("weight")))
        .withColumn("budget", F.round("target").cast("long"))
        .select(
            _source_join_key().alias("origin"),
            "source_size",
            "target",
            expr("budget div greatest(source_size, 1) AS epochs"),
            expr("budget % greatest(source_size, 1) AS remainder"),
        )
    )


def _find_cutoff_keys(plan: DataFrame) -> DataFrame:
    """Find each source's first sort key that is not fully included in its last epoch."""
    key_stats = plan.groupBy(_source_join_key().alias("origin"), "epochs", "key").agg(
        F.max("words_left").alias("words_left"),
        F.max("size").alias("cut_size"),
        F.sum("size").alias("words"),
        (count("*") > 1).alias("tied"),
    )
    cutoffs = key_stats.filter("words_left >= 0 AND words_left < words")
    return cutoffs.withColumnRenamed("key", "cut_key").drop("words")


def _allocate_remaining_words(df: DataFrame, is_tied: Column) -> DataFrame:
    """Allocate ``words_left`` sequentially across duplicate rows tied at the cutoff key."""
    with Workspace(df.sparkSession, "ties") as workspace:
        ties = workspace.store(with_row_id(df.filter(is_tied)), "ties")
        ties = with_prefix_sum(ties, "origin", [], col("cut_size"))
    ties = ties.withColumn("words_left", col("words_left") - col("before"))
    return df.filter(~is_tied).unionByName(ties.drop("row_no", "before"))


def _truncate_to_words(n_words: Column, n_chars_type: str | None) -> Column:
    """Return the ``row`` struct with its text truncated to ``n_words`` words."""
    pattern = format_string(
        f"^(?:{WHITESPACE_PATTERN}*+{NON_WHITESPACE_PATTERN}++){{%d}}+", n_words
    )
    text = regexp_substr("row.text", pattern)
    row = col("row").withField("text", text)
    return (
        row.withField("n_chars", length(text).cast(n_chars_type))
        if n_chars_type
        else row
    )
