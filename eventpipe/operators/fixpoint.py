"""An iterative solver for PageRank-like equations on an undirected graph."""

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from eventpipe.operators.skew import SALT, HotKeys
from eventpipe.scratch import Workspace, cached
from eventpipe.session import get_broadcast_threshold, get_shuffle_partitions

# Iterations to run in one query plan before truncating the lineage and checking convergence.
_CHECKPOINT_INTERVAL = 6
_MAX_CHECKPOINTS = 100
_STATE_BYTES_PER_NODE = 32
_MIN_TERMS_PER_TASK = 100_000


@dataclass(frozen=True)
class LinearSystem:
    """A ``node``'s value is the sum of ``base + factor * source's value`` over its ``terms``.

    Every node has one self-loop term, which holds its base. Bases and factors are non-negative, and
    every ``hops`` iterations scale the error by a factor of at most ``contraction``.
    """

    terms: DataFrame
    node_count: int
    max_terms: int
    contraction: float
    hops: int


def solve(
    system: LinearSystem, initial_offset: float, tolerance: float, work: Workspace
) -> DataFrame:
    """Solve for each ``node``'s ``value``, guaranteeing a relative error within ``tolerance``.

    The initial guess for each node is its base plus ``initial_offset``.
    """
    terms, join_sources = _partition_terms(system)
    weights = _chebyshev_weights(system.contraction ** (1 / system.hops))
    with cached(terms):
        # Populate the cache up front, or every iteration in the first plan would try to do so.
        terms.count()
        guess = col("base") + initial_offset
        state = terms.filter("node = source").withColumns(
            {"guess": guess, "previous": guess}
        )
        for _ in range(_MAX_CHECKPOINTS):
            for weight in itertools.islice(weights, _CHECKPOINT_INTERVAL):
                sources = state.selectExpr("node AS source", "guess", "previous")
                state = _step(join_sources(sources), weight)
            state = work.store(state, "values")
            if _has_converged(state, system.hops / (1 - system.contraction), tolerance):
                return state.select("node", "value")
    raise ArithmeticError(
        f"No convergence within {_MAX_CHECKPOINTS * _CHECKPOINT_INTERVAL} steps."
    )


def _partition_terms(
    system: LinearSystem,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Return the terms, partitioned to avoid reshuffling, and a function that joins values to them.

    If the values fit within the broadcast threshold, terms are partitioned by node and iterations
    need no shuffle. Otherwise values are shuffled to terms partitioned by source, salting hot keys.
    """
    terms = system.terms
    spark = system.terms.sparkSession
    num_partitions = min(
        get_shuffle_partitions(spark), system.max_terms // _MIN_TERMS_PER_TASK + 1
    )
    if system.node_count * _STATE_BYTES_PER_NODE <= get_broadcast_threshold(spark):
        by_node = terms.repartition(num_partitions, "node")
        return by_node, lambda sources: by_node.join(broadcast(sources), "source")

    hot_keys = HotKeys.of(terms, ["source"])
    join_keys = ["source", SALT]
    by_source = hot_keys.scatter(terms).repartition(num_partitions, *join_keys)
    return by_source, lambda sources: by_source.join(
        hot_keys.replicate(sources).hint("shuffle_hash"), join_keys
    )


def _step(terms_with_guesses: DataFrame, weight: float) -> DataFrame:
    """Evaluate the equations at ``guess`` to get ``value``, then extrapolate the next guess.

    Each node reads its previous guesses from its self-loop term, which avoids a second join.
    """
    sums = terms_with_guesses.groupBy("node").agg(
        expr("sum(base + factor * guess) AS value"),
        expr("sum(base) AS base"),
        expr("max(guess) FILTER (WHERE node = source) AS used"),
        expr("max(previous) FILTER (WHERE node = source) AS older"),
    )
    guess = f"older + {weight!r}D * (value - older) AS guess"
    return sums.selectExpr("node", "base", "value", "used AS previous", guess)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    """Yield extrapolation weights that roughly triple convergence speed (Golub and Varga, 1961)."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight


def _has_converged(state: DataFrame, amplification: float, tolerance: float) -> bool:
    """Check convergence using two residual-based error bounds, each given half of the tolerance.

    Residuals within a fraction of their bases cause a relative error of at most that fraction. Any
    excess adds an absolute error of at most ``amplification`` times the maximum excess.
    """
    half_tolerance = tolerance / (2 + 2 * tolerance)
    excess = F.abs(col("value") - col("previous")) - half_tolerance * col("base")
    exceeds_tolerance = F.max(excess) * amplification > half_tolerance * F.min("value")
    return not state.agg(exceeds_tolerance).first()[0]
