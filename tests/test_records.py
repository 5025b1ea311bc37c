"""Tests for cleaning, decoding, encoding and validation. The malformed inputs are synthetic."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, expr

from eventpipe import record
from eventpipe.functions.counts import true_count
from eventpipe.operators.cleaning import clean
from eventpipe.operators.codec import decode_json, encode_pins
from eventpipe.operators.validation import validate
from eventpipe.plans.archive import field_values, infer_schema, read_all_fields
from eventpipe.queries.ingestion import encode_pin_messages
from tests.odd_rows import MALFORMED_BODIES
from tests.support import create_df, make_posted_record, read_table_rows, collect_tuples

INVALID_JSON_OBJECTS = [
    None,
    *MALFORMED_BODIES,
    '{"index": NaN}',
    '{"index": 1,}',
    '{"other": "a\tb"}',
]


def bodies(spark, texts):
    return create_df(spark, [{"body": text} for text in texts], {"body": "string"})


def make_modified_bodies(spark, cases):
    return bodies(
        spark,
        [
            json.dumps(make_posted_record(**{field: value}))
            for field, value, *_ in cases
        ],
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_cleaning_rules(spark):
    cases = [
        ("title", "No Title Data Available", None),
        ("title", "no title data available", "no title data available"),
        ("title", "User Info Error", "User Info Error"),
        ("title", " ", " "),
        ("description", "No description available Story format", None),
        ("description", "No description available", "No description available"),
        ("image_src", "Image src error.", None),
        ("image_src", "Image src error", "Image src error"),
        ("follower_count", "User Info Error", None),
        ("follower_count", "1.5k", 1),
        ("save_location", "Local save in /a/Local save in b", "/a/b"),
        ("save_location", "Local save in ", None),
        ("category", "", None),
        ("index", 2**31 - 1, 2**31 - 1),
        ("index", 2**31, None),
        ("downloaded", -(2**31) - 1, None),
    ]
    pins = clean(
        create_df(
            spark,
            [make_posted_record(**{field: raw}) for field, raw, _ in cases],
            record.RAW_SCHEMA,
        )
    )
    assert pins.dtypes == list(record.CLEAN_SCHEMA.items())
    for (field, raw, expected), row in zip(cases, pins.collect(), strict=True):
        assert row[record.get_stored_name(field)] == expected, raw


def test_cleaning_accepts_field_subset_and_preserves_passthrough_columns(spark):
    df = create_df(
        spark,
        [{"note": "", "follower_count": "3B"}],
        record.POSTED_SCHEMA | {"note": "string"},
    )
    pins = clean(
        df.select("follower_count", "note"), keep=["note"], read_count=true_count
    )
    assert collect_tuples(pins) == [("", 3_000_000_000)]


def test_type_mismatch_does_not_affect_other_fields(spark):
    cases = [
        ("index", "2", None),
        ("index", 7.0, None),
        ("index", 2**31, None),
        ("index", {"title": "inner"}, None),
        ("downloaded", True, None),
        ("description", 5, "5"),
        ("description", False, "false"),
        ("description", {"a": [1]}, '{"a":[1]}'),
    ]
    decoded = decode_json(
        make_modified_bodies(spark, cases), col("body"), record.WIRE_SCHEMA
    ).collect()
    for (field, _, expected), row in zip(cases, decoded, strict=True):
        assert (row.malformed, row[field], row.title) == (
            False,
            expected,
            make_posted_record()["title"],
        )


def test_numbers_in_string_fields_preserve_formatting(spark):
    values = ["1.50", "1e3", "12345678.50", "-1E+999", "-0", f"0.{'123' * 20}", "7"]
    values += ['[1.10,{"a":-0.0,"b":"2.50"}]', r'{"say \": 1.0,":2e0}']
    texts = [
        f'{{"index": -0, "x": 1.0, "title":\n{text} , "downloaded": 1.0}}'
        for text in values
    ]
    decoded = decode_json(bodies(spark, texts), col("body"), record.WIRE_SCHEMA)
    assert collect_tuples(decoded["index", "title", "downloaded"]) == [
        (0, text, None) for text in values
    ]


def test_invalid_json_numbers_are_flagged_as_malformed(spark):
    texts = [
        f'{{"a": 1.5, "title": {value}}}'
        for value in ("01.5", "1.", "1.5.5", "1e", "-.5")
    ]
    decoded = decode_json(
        bodies(spark, [*texts, '{"a": 0, 1.5: 2}']), col("body"), record.WIRE_SCHEMA
    )
    assert collect_tuples(decoded.select("malformed").distinct()) == [(True,)]


def test_string_exceeding_parser_limit_is_flagged_as_malformed(spark):
    body = expr("""concat('{"index": 1, "title": "', repeat('x', int(id)), '"}')""")
    decoded = decode_json(
        spark.range(19_000_000, 23_000_000, 2_000_000), body, record.WIRE_SCHEMA
    )
    assert collect_tuples(decoded["malformed", "index"]) == [(False, 1), (True, None)]


def test_string_field_rejects_object_with_duplicate_keys(spark):
    body = json.dumps(make_posted_record(title=0, tag_list="[draft]"))
    body = body.replace('"title": 0', '"title": {"a": {"b": 1, "b": 2}, "a": 2}')
    assert validate(bodies(spark, [body]), "body").first().errors == "title:type"


def test_invalid_json_objects_are_malformed_with_all_fields_null(spark):
    invalid_df = bodies(spark, INVALID_JSON_OBJECTS)
    all_null = (True, *[None] * len(record.WIRE_SCHEMA))
    assert collect_tuples(decode_json(invalid_df, col("body"), record.WIRE_SCHEMA)) == [
        all_null
    ] * len(INVALID_JSON_OBJECTS)
    validated_df = validate(invalid_df, "body").select("accepted", "errors")
    assert collect_tuples(validated_df) == [(False, "body:malformed")] * len(
        INVALID_JSON_OBJECTS
    )
    assert infer_schema(invalid_df).isEmpty()


@pytest.mark.usefixtures("either_ansi_mode")
def test_validation_coerces_compatible_values_and_reports_errors(spark):
    cases = [
        ("title", "", "", ""),
        ("title", 5, "5", ""),
        ("title", 10**45, str(10**45), ""),
        ("title", "true", "true", ""),
        ("title", "[1]", "[1]", ""),
        ("title", "{}", "{}", ""),
        ("title", True, None, "title:type"),
        ("title", [1], None, "title:type"),
        ("title", {}, None, "title:type"),
        ("title", None, None, "title:missing"),
        ("index", "+007", 7, ""),
        ("index", -(2**63), -(2**63), ""),
        ("index", 2**63, None, "index:type"),
        ("index", " 7", None, "index:type"),
        ("index", "7\n", None, "index:type"),
        ("index", "７", None, "index:type"),
        ("index", "", None, "index:type"),
        ("index", 1.5, None, "index:type"),
        ("downloaded", True, None, "downloaded:type"),
    ]
    validated_rows = validate(make_modified_bodies(spark, cases), "body").collect()
    for (field, raw, expected, errors), row in zip(cases, validated_rows, strict=True):
        assert (row[field], row.errors, row.accepted) == (
            expected,
            errors,
            not errors,
        ), raw


def test_errors_are_listed_in_code_point_order(spark):
    errors = validate(bodies(spark, ['{"Title": "wrong case"}']), "body").first().errors
    assert errors.split(",") == sorted(
        f"{name}:missing" for name in record.POSTED_SCHEMA
    )


def test_schema_inference_merges_field_types(spark):
    events = [
        {
            "whole": 1,
            "mixed": 1,
            "real": 1,
            "flag": True,
            "list": [],
            "none": None,
            "Whole": {},
        },
        {"whole": None, "mixed": True, "real": 1e30, "list": [1], "point": 7.0},
    ]
    assert dict(
        collect_tuples(infer_schema(bodies(spark, map(json.dumps, events))))
    ) == {
        "whole": "bigint",
        "mixed": "string",
        "real": "double",
        "point": "double",
        "flag": "boolean",
        "list": "array",
        "none": "string",
        "Whole": "struct",
    }


def test_scan_with_inferred_schema_preserves_all_fields(spark):
    events = [
        {
            "index": 2**40,
            "mixed": 1,
            "real": 1,
            "flag": True,
            "a.b": [1],
            "Index": {"x": None},
        },
        {"index": None, "mixed": "one", "real": 0.5},
    ]
    archive_df = bodies(spark, [*map(json.dumps, events), "{", " "])
    scanned_df = read_all_fields(archive_df)
    assert scanned_df.columns == ["Index", "a.b", "flag", "index", "mixed", "real"]
    assert collect_tuples(scanned_df) == [
        ('{"x":null}', "[1]", True, 2**40, "1", 1.0),
        (None, None, None, None, "one", 0.5),
        (None,) * 6,
    ]


def test_wide_schema_can_be_queried(spark):
    archive_df = bodies(
        spark, [json.dumps({f"junk{i}_": i for i in range(1_500)} | {"title": 1})]
    )
    projected_df = read_all_fields(
        archive_df, named_in="SELECT JUNK1200_ FROM archived_events"
    )
    assert projected_df.first().asDict() == {"junk1200_": 1200, "title": 1}
    assert field_values(archive_df).count() == 1_501


@pytest.mark.usefixtures("either_ansi_mode")
def test_field_values_use_inferred_field_type(spark):
    events = [
        '{"n": 1, "real": 1, "mixed": 5, "no": null}',
        '{"real": 0.5, "mixed": "", "N": [1]}',
    ]
    assert set(
        collect_tuples(field_values(bodies(spark, [*events, "{}", " ", "[1]"])))
    ) == {
        ("n", "bigint", 1, None, None),
        ("real", "double", None, 1.0, None),
        ("real", "double", None, 0.5, None),
        ("mixed", "string", None, None, "5"),
        ("mixed", "string", None, None, ""),
        ("N", "array", None, None, "[1]"),
        (None, None, None, None, "[1]"),
    }


RECORD_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none()
        | (st.text() if data_type == "string" else st.integers(-(2**63), 2**63 - 1))
        for name, data_type in record.POSTED_SCHEMA.items()
    }
)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(RECORD_STRATEGY, min_size=5, max_size=10))
def test_encode_decode_round_trip(spark, records):
    encoded = encode_pins(create_df(spark, records, record.POSTED_SCHEMA))
    decoded = decode_json(encoded, col("payload"), record.POSTED_SCHEMA).drop(
        "malformed"
    )
    assert decoded.toArrow().to_pylist() == records


def test_messages_are_ascii_lines_with_every_field_in_order(spark, any_data):
    payloads = dict(collect_tuples(encode_pin_messages(spark, any_data)))
    raw_pins = read_table_rows(any_data, "raw_pins")
    assert len(payloads) == len(raw_pins)
    for pin in raw_pins:
        payload = payloads[pin["event_no"]]
        assert payload.isascii() and len(payload.splitlines()) == 1
        assert list(json.loads(payload).items()) == [
            (name, pin[name]) for name in record.POSTED_SCHEMA
        ]
