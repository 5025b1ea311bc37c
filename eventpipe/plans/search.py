"""Keyword search over the serving table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    isnotnull,
    lower,
    size,
    when,
)

from eventpipe import record
from eventpipe.functions.text import words


def search(pins: DataFrame, search_words: Iterable[str]) -> DataFrame:
    """Find pins with a row that contains every search word across its title, description and tags.

    Matching is case-insensitive. ``hit_count`` is the highest total number of occurrences in any
    of the pin's matching rows.
    """
    terms = sorted({word.lower() for word in search_words})
    if not terms:
        raise ValueError("Give at least one word to search for.")

    # A substring prefilter drops most rows before tokenization. It is limited to ASCII words, as
    # other characters may lowercase differently in the full text than in an isolated word.
    candidates = pins.filter(isnotnull("unique_id"))
    text = lower(concat_ws(" ", *record.DESCRIPTIVE_FIELDS))
    for word in filter(str.isascii, terms):
        candidates = candidates.filter(text.contains(word))

    hits = F.filter(words(*record.DESCRIPTIVE_FIELDS), lambda word: word.isin(terms))
    has_all_terms = size(array_distinct("hits")) == len(terms)
    return (
        candidates.select("unique_id", hits.alias("hits"))
        .groupBy("unique_id")
        .agg(F.max(when(has_all_terms, size("hits"))).cast("bigint").alias("hit_count"))
        .filter(isnotnull("hit_count"))
    )
