"""Per-document text statistics, computed within each row to avoid a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from eventpipe.llm.corpus import NON_WHITESPACE_PATTERN, WORD_PATTERN, text_or_empty

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8


def text_statistics(docs: DataFrame, **columns: Column) -> DataFrame:
    """Return the given columns plus the counts below, which are all 0 for null or empty text.

    ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_digits``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    """
    text = text_or_empty()
    tokenized = docs.select(
        *(column.alias(name) for name, column in columns.items()),
        text.alias("_text"),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("_words"),
        F.filter(
            split(text, "\n"), lambda line: line.rlike(NON_WHITESPACE_PATTERN)
        ).alias("_lines"),
    )
    counts = {
        "n_words": size("_words"),
        "n_distinct_words": size(array_distinct("_words")),
        "word_chars": length(concat_ws("", "_words")),
        "n_symbols": regexp_count("_text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("_text", lit(r"\p{Lu}")),
        "n_digits": regexp_count("_text", lit("[0-9]")),
        "n_lines": size("_lines"),
        "n_dup_lines": size("_lines") - size(array_distinct("_lines")),
        "n_repeat_words": _count_repeated_words(col("_words")),
    }
    return tokenized.select(
        *columns, *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes and skip the exact comparison.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [values[start + offset] for offset in range(REPEAT_WINDOW)]

    ngram_hashes = _bind_once(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda start: xxhash64(*get_ngram(word_hashes, start))
        ),
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(words, start)).alias("words"),
            start.alias("start"),
        ),
    )
    repeated_starts = _bind_once(sort_array(ngrams), _repeated_window_starts)
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(ngram_hashes)) > size(words) - REPEAT_WINDOW, 0)
        .otherwise(_bind_once(sort_array(repeated_starts), _count_covered_words))
    )


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the start offsets of the duplicate n-grams in a sorted array."""

    def is_duplicate(ngram: Column, index: Column) -> Column:
        return ngram.words.isin(
            get(ordered, index - 1).words, get(ordered, index + 1).words
        )

    return F.filter(ordered, is_duplicate).start


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted offsets, counting overlaps once."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(REPEAT_WINDOW)),
    )
    return aggregate(word_counts, lit(0), lambda acc, count: acc + count)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), lambda bound: func(bound))[0]
