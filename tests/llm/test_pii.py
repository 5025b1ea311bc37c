"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict
from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventpipe.llm import pii, queries
from eventpipe.llm.identifiers import (
    IDENTIFIER_TYPES,
    normalize_identifier,
    find_identifiers,
)
from eventpipe.llm.pii import RedactionPolicy, find_personal_data, sanitise
from tests.llm.corpora import (
    collect_dicts,
    create_documents_df,
    make_numbered_documents,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import assert_same_rows, get_latest_stages

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *(
        "@",
        ".",
        "-",
        " ",
        "+",
        "(",
        "_",
        "é",
        "a",
        "b.c",
        "0",
        "1.2",
        "255",
        "256",
        "0007",
        "５",
    ),
    *("4111 1111 1111 1111", "+1 (555) 010-9999", "192.0.2.1", "jo@mail.example"),
]


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_digits = "".join(
            str(digit * (1 + i % 2)) for i, digit in enumerate(digits[::-1])
        )
        return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return kind == "email" or 8 <= len(digits) <= 15


def plain_spans(text: str) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]


def brute_force_disclosures(
    texts: list[str], policy: RedactionPolicy
) -> list[list[tuple]]:
    """Return the spans of disclosing terms in each text by scoring every word-entity pair."""
    inverted_index = defaultdict(set)
    for doc_id, text in enumerate(texts):
        entities = [normalize_identifier(span, text) for span in find_identifiers(text)]
        for key in [*entities, *map(str.lower, re.findall(r"\w+", text))]:
            inverted_index[key].add(doc_id)

    def score_disclosure(entity_docs: set, term_docs: set) -> float:
        shared_docs = entity_docs & term_docs
        if (
            len(entity_docs) == len(texts)
            or len({texts[doc_id] for doc_id in shared_docs}) < policy.min_texts
        ):
            return 0
        return 1 + math.log(len(shared_docs) / len(term_docs)) / math.log(
            len(texts) / len(entity_docs)
        )

    def find_disclosing_spans(text: str):
        spans = find_identifiers(text)
        entity_postings = [
            inverted_index[normalize_identifier(span, text)] for span in spans
        ]
        for word in re.finditer(r"\w+", text if spans else ""):
            max_score = max(
                score_disclosure(doc_ids, inverted_index[word[0].lower()])
                for doc_ids in entity_postings
            )
            is_outside = all(
                word.end() <= span.start or span.end <= word.start() for span in spans
            )
            if is_outside and max_score >= policy.generalise_from:
                yield (
                    "removed" if max_score >= policy.remove_from else "generalised",
                    *word.span(),
                )

    return [sorted(find_disclosing_spans(text)) for text in texts]


def get_added_spans(
    spark, texts: list[str], policy: RedactionPolicy = RedactionPolicy()
) -> list[list[tuple]]:
    findings = collect_dicts(
        find_personal_data(
            create_documents_df(spark, make_numbered_documents(texts)), policy
        ).orderBy("doc_id")
    )
    spans_per_doc = (
        [tuple(span.values()) for span in row["spans"]] for row in findings
    )
    return [
        [span for span in doc_spans if span[0] not in IDENTIFIER_TYPES]
        for doc_spans in spans_per_doc
    ]


def make_entity_corpus() -> list[dict]:
    rng = random.Random(13)
    mentions = [
        "🌿 write to Quillfeather at jo@mail.example or call Marrow, the keeper",
        f"ask Marrow at JO@mail.example today {'and so on ' * 9} says marrow",
        "a marrow grows in the garden",
    ]
    common_text = (
        "write to us at the mail example or call and ask the keeper today jo says so on"
    )
    return make_numbered_documents(
        [
            *mentions,
            None,
            *(f"{common_text} {generate_text(rng, 5)}" for _ in range(500)),
        ]
    )


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_identifiers_match_reference_regexes(text):
    assert find_identifiers(text) == plain_spans(text)


@settings(max_examples=1_500, deadline=None, database=None)
@given(st.text(st.characters(codec="ascii")) | st.text("aB_7 .\x1c\xa0’éİΣ手"))
def test_distinct_terms_match_unicode_word_regex(text):
    assert pii._distinct_terms(text) == {
        word.lower() for word in re.findall(r"\w+", text)
    }


@pytest.mark.parametrize("unit", ["a", "7", "a@", "1 ", "+1", "@a.b@"])
def test_repetitive_input_is_scanned_in_linear_time(unit):
    spans = find_identifiers(f"{unit * 300_000} x {'9' * 5_000}.1.1.1 jo@mail.example")
    assert spans[-1].kind == "email"


def test_base_spans_are_preserved_and_clean_documents_have_no_spans(spark, any_corpus):
    def serialize_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    expected = []
    for row in read_table_rows(any_corpus):
        spans = plain_spans(row["text"] or "")
        counts = (sum(span[0] == kind for span in spans) for kind in IDENTIFIER_TYPES)
        digest = hashlib.sha256(serialize_spans(spans).encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest))
    findings_df = queries.personal_data(spark, any_corpus)
    assert_same_rows(findings_df.drop("spans"), expected)
    for row in collect_dicts(findings_df):
        base_spans = re.sub(",(generalised|removed):.*", "", row["spans"])
        assert hashlib.sha256(base_spans.encode()).hexdigest() == row["base_sha256"]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_terms_are_removed_or_generalised_by_disclosure_score(spark):
    rows = make_entity_corpus()
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    sanitised_df = sanitise(docs_df, find_personal_data(docs_df))
    assert sanitised_df.dtypes == docs_df.dtypes
    assert [row["text"] for row in collect_dicts(sanitised_df.orderBy("doc_id"))] == [
        "🌿 write to  at [email] or call [name], the keeper",
        f"ask [name] at [email] today {'and so on ' * 9} says [word]",
        *(row["text"] for row in rows[2:]),
    ]


@pytest.mark.parametrize(
    ("policy", "kinds"),
    [
        (RedactionPolicy(min_texts=2), ["email", "generalised"]),
        (RedactionPolicy(generalise_from=0.95), ["email", "removed"]),
        (RedactionPolicy(window=1), ["email"]),
    ],
)
def test_policy_controls_which_terms_are_redacted(spark, policy, kinds):
    findings_df = find_personal_data(
        create_documents_df(spark, make_entity_corpus()), policy
    ).filter("doc_id = 0")
    assert [span["kind"] for span in collect_dicts(findings_df)[0]["spans"]] == kinds


def test_surname_is_removed_regardless_of_distance_from_email(spark):
    distant_mentions = [
        f"Marrow {'and so on ' * gap} jo@mail.example" for gap in range(2, 11)
    ]
    texts = ["Marrow jo@mail.example", *distant_mentions, *["and so on"] * 500]
    assert get_added_spans(spark, texts) == [[("removed", 0, 6)]] * 10 + [[]] * 500


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "policy", [RedactionPolicy(), RedactionPolicy(0.6, 0.8, min_texts=2)]
)
def test_pruning_preserves_all_disclosing_terms(spark, policy):
    rng, texts = random.Random(14), []
    for _ in range(200):
        person_ids = [
            int(rng.paretovariate(0.5)) for _ in range(rng.choice([0, 0, 1, 3]))
        ]
        words = [f"w{int(rng.paretovariate(0.4))}" for _ in range(30)]
        for person_id in person_ids:
            words += [
                f"p{person_id}@mail.example",
                f"p{person_id}@work.example",
                f"Name{person_id // 2}",
            ]
        rng.shuffle(words)
        texts += [" ".join([*words, "all@mail.example"])] * rng.choice([1, 1, 1, 3])
    assert get_added_spans(spark, texts, policy) == brute_force_disclosures(
        texts, policy
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_common_word_positions_are_not_shuffled(spark):
    def measure_shuffle_bytes(repeats: int) -> int:
        rng = random.Random(15)
        words = [f"w{i}" for i in range(50)] * repeats
        fillers = (" ".join(rng.sample(words, len(words))) for _ in range(40))
        texts = [
            f"Name{i} p{i}@mail.example {filler}" for i, filler in enumerate(fillers)
        ]
        last_stage_id = max(
            (stage.stageId() for stage in get_latest_stages(spark, 1)), default=-1
        )
        assert get_added_spans(spark, texts) == brute_force_disclosures(
            texts, RedactionPolicy()
        )
        stages = takewhile(
            lambda stage: stage.stageId() > last_stage_id, get_latest_stages(spark)
        )
        return sum(stage.shuffleWriteBytes() for stage in stages)

    assert measure_shuffle_bytes(repeats=40) < 1.2 * measure_shuffle_bytes(repeats=1)


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("common_terms", [0, 5, 1_000])
def test_edge_case_rows_get_correct_spans_for_any_common_term_limit(
    spark, monkeypatch, common_terms
):
    monkeypatch.setattr(pii, "_COMMON_TERMS", common_terms)
    duplicate_text = "Marrow and jo@mail.example and marrow"
    edge_cases = [
        (None, duplicate_text),
        (1, duplicate_text),
        (1, duplicate_text),
        (1, None),
        (None, ""),
        (2, "192.0.2.1"),
    ]
    signature_rows = [
        (3, f"and so Quill{i % 20} of Acme, all@work.example") for i in range(30)
    ]
    doc_ids, texts = zip(*edge_cases, *signature_rows, *[(4, "and so on of")] * 60)
    findings_df = find_personal_data(
        create_documents_df(
            spark,
            [{"doc_id": doc_id, "text": text} for doc_id, text in zip(doc_ids, texts)],
        )
    )
    texts = [text or "" for text in texts]
    expected_spans = map(
        list.__add__,
        map(plain_spans, texts),
        brute_force_disclosures(texts, RedactionPolicy()),
    )
    assert_same_rows(
        [(row.doc_id, *map(tuple, row.spans)) for row in findings_df.collect()],
        [(doc_id, *doc_spans) for doc_id, doc_spans in zip(doc_ids, expected_spans)],
    )


def test_all_names_in_long_address_list_are_flagged(spark):
    entries = " ".join(f"Name{i} p{i}@mail.example" for i in range(10_000))
    spans_per_doc = get_added_spans(spark, [entries, f"{entries} end", "the end"])
    assert list(map(len, spans_per_doc)) == [10_000, 10_000, 0]


def test_overlapping_identifiers_are_masked_together(spark):
    docs_df = create_documents_df(
        spark, make_numbered_documents(["to +1 192.0.2.100-7 or jo@192.0.2.1."])
    )
    assert (
        collect_dicts(sanitise(docs_df, find_personal_data(docs_df)))[0]["text"]
        == "to [phone] or [email]."
    )


def test_n_chars_is_updated_only_for_redacted_texts(spark):
    rows = [
        row | {"n_chars": 99}
        for row in make_numbered_documents(["🌿 jo@mail.example", "clean", "", None])
    ]
    docs_df = create_documents_df(spark, rows)
    findings_df = find_personal_data(docs_df)
    expected = [rows[0] | {"text": "🌿 [email]", "n_chars": 9}, *rows[1:]]
    assert collect_dicts(sanitise(docs_df, findings_df).orderBy("doc_id")) == expected
    assert sanitise(docs_df.select("doc_id", "text"), findings_df).columns == [
        "doc_id",
        "text",
    ]
