"""Skew-aware joins that use key salting.

Adaptive Query Execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Nearly every join here has an aggregate on one side, so hot keys are salted explicitly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from eventpipe.session import get_shuffle_partitions, will_be_broadcast

SALT = "_salt"

_SAMPLE_FRACTION = 0.05
# A key is hot if it alone would fill this share of an average shuffle partition.
_HOT_SHARE_OF_PARTITION = 0.5
_MIN_SAMPLED_ROWS = 8


@dataclass(frozen=True)
class HotKeys:
    """The most frequent keys of a table, stored as hashes.

    They only affect partitioning. False positives and false negatives do not change results.
    """

    key: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        key: Sequence[str],
        derive_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> HotKeys:
        """Detect hot keys from a sample. There are at most a few per shuffle partition.

        If the keys are expensive to compute, pass ``derive_keys`` to compute them after sampling.
        """
        max_hot_keys = int(
            get_shuffle_partitions(rows.sparkSession) / _HOT_SHARE_OF_PARTITION
        )
        sample = derive_keys(rows.sample(_SAMPLE_FRACTION, seed=0))
        sample = sample.select(xxhash64(*key).alias("hash"))
        # The rollup adds a grand total row with a null hash, which gives the sample size.
        counts = dict(
            sample.rollup("hash").count().orderBy(desc("count")).take(max_hot_keys + 1)
        )
        threshold = max(counts.pop(None, 0) / max_hot_keys, _MIN_SAMPLED_ROWS)
        return cls(
            key, [key_hash for key_hash, count in counts.items() if count >= threshold]
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.key).isin(list(self.hashes))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that spreads hot keys across partitions and is 0 for all other keys.

        The salt comes from the partition ID. Unlike a hash it separates exact duplicates, and
        unlike a random number it is deterministic across task retries.
        """
        salt = spark_partition_id() % get_shuffle_partitions(rows.sparkSession)
        return rows.withColumn(SALT, when(self.matches(), salt).otherwise(0))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot key's rows once per salt value that `scatter` can assign."""
        max_salt = when(
            self.matches(), get_shuffle_partitions(rows.sparkSession) - 1
        ).otherwise(0)
        return rows.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the key columns, salting only the hot keys."""
        if not self:
            return rows.join(table, list(self.key), how)
        return (
            self.scatter(rows)
            .join(self.replicate(table), [*self.key, SALT], how)
            .drop(SALT)
        )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Join rows with a possibly skewed key to a lookup table of any size with few rows per key.

    Salting is skipped if Spark will broadcast the table, since the rows are not shuffled.
    Otherwise hot keys are sampled from ``rows``, or from ``keys_like`` if the caller has a
    DataFrame with the same hot keys that is cheaper to read.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A salted join cannot keep unmatched table rows, as {how!r} would."
        )
    if will_be_broadcast(table):
        return rows.join(table, list(key), how)
    return HotKeys.of(rows if keys_like is None else keys_like, key).join(
        rows, table, how
    )


def lookup_small(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    max_broadcast_rows: int = 100_000,
) -> DataFrame:
    """Broadcast join a narrow lookup table if it is small enough, or fall back to `lookup`."""
    head = table.limit(max_broadcast_rows + 1).toArrow()
    if head.num_rows > max_broadcast_rows:
        return lookup(rows, table, key, how)
    return rows.join(broadcast(rows.sparkSession.createDataFrame(head)), list(key), how)
