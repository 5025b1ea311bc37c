import math
import re
from datetime import UTC, date, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eventpipe.functions.counts import standard_count, true_count
from eventpipe.functions.digests import row_digest
from eventpipe.functions.text import tags, words
from eventpipe.functions.utc import utc_day, utc_week
from tests.support import create_df, parse_tag_set

# (input text, expected standard_count, expected true_count)
FOLLOWER_COUNT_CASES = [
    ("25k", 25_000, 25_000),
    ("3M", 3_000_000, 3_000_000),
    ("2B", 2_000_000_000, 2_000_000_000),
    ("0k", 0, 0),
    ("532", None, 532),
    ("1.5k", 1, 1_500),
    ("4.35M", 4, 4_350_000),
    ("1.2345k", 1, 1_234),
    ("1." + "9" * 40 + "k", 1, None),
    ("0" * 50 + "7k", 7_000, None),
    (".5k", 0, None),
    ("-.5k", 0, None),
    ("2147483k", 2_147_483_000, 2_147_483_000),
    ("2147484k", None, 2_147_484_000),
    ("-2147483648.1k", -(2**31), None),
    ("3B", None, 3_000_000_000),
    ("9223372036.854775807B", None, 2**63 - 1),
    ("9223372036.854775808B", None, None),
    ("999999999999999999.999999999B", None, None),
    ("k", 0, None),
    ("1k2k", 10_002_000, None),
    ("1M2k", None, None),
    ("-5k", -5_000, None),
    ("\t +5k", 5_000, None),
    ("5k ", None, None),
    ("5k\n", None, None),
    ("5K", None, None),
    ("５k", None, None),
    ("1e3k", None, None),
    ("1,200k", None, None),
    ("User Info Error", None, None),
    ("", None, None),
    (None, None, None),
]


def evaluate(spark, function, values, data_type="string") -> list:
    df = create_df(spark, [{"value": value} for value in values], {"value": data_type})
    return [row[0] for row in df.select(function(col("value"))).collect()]


@pytest.mark.usefixtures("either_ansi_mode")
def test_standard_and_true_count_parsing(spark):
    texts, expected_standard, expected_true = map(list, zip(*FOLLOWER_COUNT_CASES))
    assert evaluate(spark, standard_count, texts) == expected_standard
    assert evaluate(spark, true_count, texts) == expected_true


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text("0123456789.kMB- ", max_size=22), min_size=40, max_size=80))
def test_true_count_is_exact_for_any_text(spark, texts):
    def parse_expected_count(text):
        match = re.fullmatch(r"([0-9]{1,18}(?:\.[0-9]{1,9})?)([kMB]?)", text)
        if not match:
            return None
        value = math.floor(
            Fraction(match[1]) * 1000 ** ["", "k", "M", "B"].index(match[2])
        )
        return value if value < 2**63 else None

    assert evaluate(spark, true_count, texts) == list(map(parse_expected_count, texts))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÖö糸, \t", max_size=12), min_size=40, max_size=80)
)
def test_tags_are_distinct_trimmed_and_lower_case(spark, tag_lists):
    actual = evaluate(spark, tags, tag_lists)
    assert list(map(sorted, actual)) == [
        sorted(parse_tag_set(tag_list)) for tag_list in tag_lists
    ]


def test_words_extracts_alphanumeric_tokens(spark):
    texts = ["Easy_IDEAS, 4you!", "Größe 手作り🌿x", "İz", None]
    expected = [["easy", "ideas", "4you"], ["größe", "手作り", "x"], ["İz".lower()], []]
    assert evaluate(spark, words, texts) == expected


def test_day_and_week_boundaries_use_utc(spark):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999_999, UTC),
        datetime(2025, 3, 10, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    days = [date(2025, 3, 9), date(2025, 3, 10), date(1969, 12, 31)]
    mondays = [date(2025, 3, 3), date(2025, 3, 10), date(1969, 12, 29)]
    assert evaluate(spark, utc_day, timestamps, "timestamp") == days
    assert evaluate(spark, utc_week, timestamps, "timestamp") == mondays


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    values = [None, "", "a", ":", "-1", "1:a", "a:1", "0:"]
    pairs = [{"x": x, "y": y} for x in values for y in values]
    df = create_df(spark, pairs * 2, {"x": "string", "y": "string"})
    assert df.select(row_digest(["x", "y"])).distinct().count() == len(pairs)
