"""Feature selection of cues: terms associated with toxic labels (Yang and Pedersen, ICML 1997).

Low-resource languages and rare types of toxicity have too few examples for their terms to be
significant across all toxic texts. The test is therefore repeated on the toxic texts not yet
covered by a cue, as in sequential covering (Fürnkranz, 1999). Repeated use of a term is tested as
a separate feature, since insults tend to be repeated and incidental occurrences do not.
"""

import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, explode, least, lit, log, zeroifnull

from eventpipe.llm.workers import make_text_udf
from eventpipe.scratch import Workspace

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 5
_REPEAT_SUFFIX = "+"
# A cue must be this many times as frequent in toxic texts as in non-toxic ones, with a G statistic
# that only about one term in 20,000 reaches by chance.
_MIN_LIFT = 3
_MIN_G_STATISTIC = 15
# Cues from later passes must each occur in this many uncovered texts, and together cover this
# fraction of them. This avoids overfitting to label noise and keeps the pass count logarithmic.
_MIN_TEXTS = 2
_MIN_SHARE = 0.25


def terms(text: str) -> list[str]:
    """Return the lowercased words, plus prefix stems of longer words to match inflected forms."""
    words = _WORD_PATTERN.findall(text.lower())
    return words + [
        word[:_STEM_LENGTH] + "*" for word in words if len(word) > _STEM_LENGTH
    ]


def select_cues(examples: DataFrame, max_cues: int, workspace: Workspace) -> list[str]:
    """Select up to ``max_cues`` terms by G-test on materialized ``text`` and ``toxic`` examples.

    Cues are ordered by pass, then by descending significance. Returns an empty list if the
    examples contain only one class.
    """
    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    num_toxic = class_counts[True]
    num_non_toxic = class_counts[False]
    if not num_toxic or not num_non_toxic:
        return []
    counts = workspace.store(_count_features(examples).filter("in_toxic > 0"), "traits")
    # No term is significant in a tiny sample, so cap the threshold at half of a perfect cue's G.
    min_g = least(
        lit(_MIN_G_STATISTIC),
        -_log_likelihood(lit(num_toxic), num_toxic + num_non_toxic),
    )
    cues = _select_significant_terms(counts, num_toxic, num_non_toxic, min_g, max_cues)

    uncovered = workspace.store(
        _drop_examples_with_cues(examples.filter("toxic"), cues), "unexplained"
    )
    num_uncovered = uncovered.count()
    while num_uncovered >= _MIN_TEXTS and len(cues) < max_cues:
        pass_counts = (
            _count_features(uncovered)
            .drop("in_others")
            .filter(col("in_toxic") >= _MIN_TEXTS)
        )
        pass_counts = pass_counts.join(counts.drop("in_toxic"), "trait")
        new_cues = _select_significant_terms(
            pass_counts,
            num_uncovered,
            num_non_toxic,
            lit(_MIN_G_STATISTIC),
            max_cues - len(cues),
        )
        if not new_cues:
            break
        uncovered = workspace.store(
            _drop_examples_with_cues(uncovered, new_cues), "unexplained"
        )
        previous_count = num_uncovered
        num_uncovered = uncovered.count()
        if previous_count - num_uncovered < _MIN_SHARE * previous_count:
            break
        cues += new_cues
    return cues


def _extract_features(text: str) -> list[str]:
    counts = Counter(terms(text))
    return [
        *counts,
        *(term + _REPEAT_SUFFIX for term, count in counts.items() if count > 1),
    ]


def _count_features(examples: DataFrame) -> DataFrame:
    """Compute each feature's (``trait``) document frequencies, ``in_toxic`` and ``in_others``."""
    features_udf = make_text_udf(
        examples.sparkSession, _extract_features, "array<string>"
    )
    return (
        examples.select("toxic", explode(features_udf("text")).alias("trait"))
        .groupBy("trait")
        .agg(
            count_if("toxic").alias("in_toxic"),
            count_if(~col("toxic")).alias("in_others"),
        )
    )


def _select_significant_terms(
    counts: DataFrame, num_toxic: int, num_non_toxic: int, min_g: Column, limit: int
) -> list[str]:
    """Return the terms of the top ``limit`` features by G that meet the lift and G thresholds."""
    in_toxic = col("in_toxic")
    in_others = col("in_others")
    alt_log_likelihood = _log_likelihood(in_toxic, num_toxic) + _log_likelihood(
        in_others, num_non_toxic
    )
    g = 2 * (
        alt_log_likelihood
        - _log_likelihood(in_toxic + in_others, num_toxic + num_non_toxic)
    )
    significant = counts.filter(
        (in_toxic / num_toxic >= _MIN_LIFT * in_others / num_non_toxic) & (g >= min_g)
    )
    top_features = significant.orderBy(g.desc(), "trait").take(limit)
    return list(
        dict.fromkeys(row.trait.removesuffix(_REPEAT_SUFFIX) for row in top_features)
    )


def _log_likelihood(successes: Column, trials: int) -> Column:
    return sum(zeroifnull(n * log(n / trials)) for n in (successes, trials - successes))


def _drop_examples_with_cues(examples: DataFrame, cues: list[str]) -> DataFrame:
    cue_set = frozenset(cues)
    spark = examples.sparkSession
    has_no_cues = make_text_udf(
        spark, lambda text: cue_set.isdisjoint(terms(text)), "boolean"
    )
    return examples.filter(has_no_cues("text")).select("toxic", "text")
