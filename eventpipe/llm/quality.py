"""Quality filters with risk-controlled cutoffs ("Learn then Test", Angelopoulos et al., 2021).

All rule cutoffs are set by a shared level, ranging from strict to lenient. In each stratum, an
exact binomial test on documents labelled good certifies the levels with an acceptable false
rejection rate. The levels are nested, so fixed-sequence testing needs no correction; a Bonferroni
correction is applied across strata. The guarantee then holds for all certified levels
simultaneously, and the one with the fewest errors on the labelled data is selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    lit,
    min_by,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from eventpipe.llm.binomial import lower_tail_p_value
from eventpipe.llm.corpus import text_or_empty
from eventpipe.llm.text_statistics import text_statistics
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace, materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
LEVELS = 21


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text if ``measure``, a SQL expression over `text_statistics`, exceeds the cutoff."""

    name: str
    measure: str
    strict: float
    lenient: float

    def cutoff(self, level: Column) -> Column:
        return self.strict + (self.lenient - self.strict) * level / (LEVELS - 1)

    def rejects(self, level: Column) -> Column:
        return coalesce(expr(self.measure) > self.cutoff(level), lit(False))


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.02, 1.0),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.1, 0.9),
    QualityRule("digits", "try_divide(n_digits, word_chars)", 0.15, 0.9),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.3, 0.9),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 7.0, 30.0),
    # One minus Herdan's C, which unlike the type-token ratio is nearly independent of length.
    QualityRule(
        "small_vocabulary",
        "1 - try_divide(ln(n_distinct_words), ln(n_words))",
        0.15,
        0.6,
    ),
)


@dataclass(frozen=True)
class RetentionGuarantee:
    """Bounds the false rejection rate of all strata simultaneously, at the given ``confidence``."""

    max_false_rejection: float = 0.05
    confidence: float = 0.95


@dataclass(frozen=True)
class QualityAssessment:
    """``verdicts`` has a row for each document, and ``cutoffs`` one for each certified stratum."""

    verdicts: DataFrame
    cutoffs: DataFrame


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    guarantee: RetentionGuarantee = RetentionGuarantee(),
    rules: Sequence[QualityRule] = RULES,
) -> QualityAssessment:
    """Calibrate cutoffs on all labels (``doc_id``, ``quality`` 1 or 0) and evaluate every row.

    A verdict has ``doc_id``, the `text_statistics`, ``base_failed``, ``failed_rules`` and ``kept``.
    The base rules reject null, overly short and overly repetitive texts. The guarantee only covers
    texts that pass them. A stratum with too few good labels to certify any level falls back to the
    base rules alone. Null counts as a stratum.

    Duplicate texts count as one trial because they are not independent. Ids with conflicting labels
    count as good, and null labels or ids are ignored. Ties go to the most lenient level.
    """
    metrics = _compute_quality_metrics(
        docs, stratum_col, doc_id=col("doc_id"), text_hash=xxhash64(text_or_empty())
    )
    metrics = materialize(metrics, "statistics")
    with Workspace(docs.sparkSession, "quality") as workspace:
        trials = workspace.store(_count_by_severity(metrics, labels, rules), "trials")
        selected_levels = materialize(_choose_levels(trials, guarantee), "levels")
    cutoffs = {rule.name: rule.cutoff(col("level")) for rule in rules}
    cutoffs = selected_levels.withColumns({"stratum": col("stratum.value")} | cutoffs)
    verdicts = _apply_rules(metrics, cutoffs, rules, keys_like=metrics)
    return QualityAssessment(verdicts.drop("stratum", "text_hash"), cutoffs)


def drop_low_quality(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Keep rows passing the ``cutoffs`` of a `QualityAssessment`, possibly of an earlier corpus."""
    metrics = _compute_quality_metrics(docs, stratum_col, row=struct("*"))
    strata = docs.select(_stratum_join_key(stratum_col).alias("stratum"))
    verdicts = _apply_rules(metrics, cutoffs, rules, keys_like=strata)
    # Avoid filter(): predicate pushdown would recompute the statistics for each condition.
    return verdicts.select(inline(when(col("kept"), array("row"))))


def _stratum_join_key(stratum_col: str) -> Column:
    """Wrap the stratum in a struct to get a null-safe join key."""
    return struct(col(stratum_col).alias("value"))


def _compute_quality_metrics(
    docs: DataFrame, stratum_col: str, **columns: Column
) -> DataFrame:
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    metrics = text_statistics(docs, stratum=_stratum_join_key(stratum_col), **columns)
    return metrics.withColumn("base_failed", expr(base_failed))


def _apply_rules(
    metrics: DataFrame,
    cutoffs: DataFrame,
    rules: Sequence[QualityRule],
    keys_like: DataFrame,
) -> DataFrame:
    levels = cutoffs.select(_stratum_join_key("stratum").alias("stratum"), "level")
    failed_rules = (when(rule.rejects(col("level")), rule.name) for rule in rules)
    return (
        lookup(metrics, levels, ["stratum"], "left", keys_like)
        .withColumn("failed_rules", array_compact(array(*failed_rules)))
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("level")
    )


def _count_by_severity(
    metrics: DataFrame, labels: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count labelled ``texts`` by stratum, label and ``severity`` (number of rejecting levels)."""
    doc_labels = labels.filter("quality IN (0, 1)").groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("quality") == 1).alias("good"))
    rejecting_levels = F.filter(
        _levels(),
        lambda level: array_max(array(*(rule.rejects(level) for rule in rules))),
    )
    return (
        lookup(metrics.filter("NOT base_failed"), doc_labels, ["doc_id"])
        .groupBy("stratum", "text_hash", size(rejecting_levels).alias("severity"))
        .agg(F.max("good").alias("good"))
        .groupBy("stratum", "good", "severity")
        .agg(count("*").alias("texts"))
    )


def _choose_levels(trials: DataFrame, guarantee: RetentionGuarantee) -> DataFrame:
    """Select the best certified ``level`` per stratum, along with its counts and p-value."""
    outcomes = (
        trials.withColumn("level", explode(_levels()))
        .groupBy("stratum", "level")
        .agg(
            expr("sum(if(good, texts, 0)) AS good_texts"),
            expr("sum(if(good AND severity > level, texts, 0)) AS good_rejected"),
            expr("sum(if(NOT good AND severity <= level, texts, 0)) AS bad_kept"),
        )
        .filter("good_texts > 0")
    )
    n_strata = trials.filter("good").agg(count_distinct("stratum")).scalar()
    p_value = lower_tail_p_value(
        col("good_rejected"), col("good_texts"), guarantee.max_false_rejection
    )
    test_results = outcomes.withColumn("p_value", p_value)
    certified_levels = test_results.filter(
        col("p_value") * n_strata <= 1 - guarantee.confidence
    )
    sort_key = expr("struct(good_rejected + bad_kept, -level)")
    best_level = min_by(struct(*certified_levels.columns), sort_key).alias("best")
    return certified_levels.groupBy("stratum").agg(best_level).select("best.*")


def _levels() -> Column:
    return sequence(lit(0), lit(LEVELS - 1))
