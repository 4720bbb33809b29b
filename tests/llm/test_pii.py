"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, collect_sorted
from tests.support import assert_same_rows, collect_tuples
from tillbook.llm import queries
from tillbook.llm.boosting import fit_trees
from tillbook.llm.pii import find_pii, fit_pii, redact_pii
from tillbook.llm.pii_candidates import KINDS, find_certain_spans
from tillbook.llm.pii_examples import made_up_example, generate_synthetic_examples

REDACTIONS = {
    "é🙂 jo.1@mail.example.com, 10.0.0.255 or +1 (555) 555-0100": "é🙂 <EMAIL>, <IP> or <PHONE>",
    "Paid with 4111 1111 1111 1111 12/30 today": "Paid with <CARD> 12/30 today",
    "Write to jo [at] example [dot] org soon": "Write to <EMAIL> soon",
    "Write to josé.luis@example.org soon": "Write to <EMAIL> soon",
    "Please call (202) 555-0143 tonight": "Please call <PHONE> tonight",
    "Tel: 2025550143": "Tel: <PHONE>",
    "Send it to DE89 3704 0044 0532 0130 00 now": "Send it to <IBAN> now",
    "Her SSN is 123-45-6789.": "Her SSN is <SSN>.",
    "Seen from 2001:db8::8a2e:370:7334 twice": "Seen from <IP> twice",
    "root@10.0.0.1 is both": "<EMAIL> is both",
}
NON_PII_TEXTS = [
    "Order no. 2025550143 was sent on 2021-03-14 at 12:30:45.",
    "The invoice 202-555-0143 covers 1914-1918 and 12 500 000 people.",
    "ISBN 978-3-16-148410-0, version 1.2.300.4, see us at www.example.org",
    "",
    None,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii(generate_synthetic_examples(spark))


def reference_certain_spans(text):
    def get_digits(value):
        return [int(character) for character in value if character in "0123456789"]

    def is_luhn_valid(value):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(get_digits(value)[::-1])
            )
            % 10
            == 0
        )

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(get_digits(value)) <= 19 and is_luhn_valid(value),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 10 <= len(get_digits(value)) <= 15),
    ]
    matches = [
        (match, kind, is_valid)
        for kind, (regex, is_valid) in enumerate(rules)
        for match in re.finditer(regex, text)
    ]
    return sorted(
        (match.start(), kind, match.end())
        for match, kind, is_valid in matches
        if is_valid(match[0])
    )


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.sampled_from(
            [*"a@._+- (é1٣", "a@b.c", "0000", "256", "1.2.", "4111111", "+1555"]
        )
    ).map("".join)
)
def test_certain_spans_match_reference_regexes(text):
    assert sorted(find_certain_spans(text)) == reference_certain_spans(text)


def test_sample_corpus_spans_match_reference_regexes(spark, odd_folder):
    rows = {
        row.doc_id: row for row in queries.personal_data(spark, odd_folder).collect()
    }
    for doc in pq.read_table(f"{odd_folder}/documents.parquet").to_pylist():
        spans, row = reference_certain_spans(doc["text"] or ""), rows[doc["doc_id"]]
        expected = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert list(row[1:5]) == [
            sum(span[1] == kind for span in spans) for kind in range(4)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(1).integers(0, 64, (2000, 4))
    labels = (features[:, 0] > 20) ^ (features[:, 1] > 40)
    assert (
        np.mean(
            (fit_trees(features[:1500], labels[:1500]).log_odds(features[1500:]) > 0)
            == labels[1500:]
        )
        > 0.98
    )


def test_held_out_precision_and_recall(model):
    examples = [made_up_example(seed) for seed in range(10**6, 10**6 + 1000)]
    expected = {
        (i, *span.values())
        for i, example in enumerate(examples)
        for span in example["spans"]
    }
    spans = model.find(pa.array([example["text"] for example in examples]))
    predicted = {(i, *span[:3]) for i in spans for span in spans[i]}
    assert len(predicted & expected) >= 0.97 * len(expected) and len(
        predicted & expected
    ) >= 0.92 * len(predicted)


def test_redacts_based_on_format_and_context(spark, model):
    rows = collect_sorted(
        redact_pii(documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), model)
    )
    assert [row.text for row in rows] == [*REDACTIONS.values(), *NON_PII_TEXTS]


def test_scans_long_character_runs_in_linear_time(spark, model):
    text = f"{'a' * 500_000} {'7' * 500_000}.1.1.1 {'b.' * 100_000} jo@example.org"
    [(spans,)] = collect_tuples(find_pii(documents(spark, [text]), model), "spans")
    assert spans == [
        {
            "kind": "email",
            "start": len(text) - 14,
            "end": len(text),
            "score": 1,
            "certain": True,
        }
    ]


def test_handles_duplicate_rows_and_column_name_collisions(spark, model):
    docs = documents(spark, ["1.2.3.4"] * 2, [None] * 2, spans=["own"] * 2)
    assert_same_rows(redact_pii(docs, model), [(None, "<IP>", "own")] * 2)
    assert collect_tuples(find_pii(docs, model), "spans.kind") == [(["ip"],)] * 2


def test_rejects_training_examples_without_candidates(spark):
    with pytest.raises(ValueError, match="no candidate"):
        fit_pii(
            generate_synthetic_examples(spark, 3).selectExpr(
                "string(NULL) AS text", "if(false, spans, NULL) AS spans"
            )
        )
