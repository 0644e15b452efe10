"""Tests for PII detection against reference regexes, and the label model against ground truth.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditloom.llm import queries
from creditloom.llm.label_model import fit_label_model, fit_span_classifier
from creditloom.llm.pii import detect_pii, redact_spans
from creditloom.sources.tables import read_table, write_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)
from tests.support import collect_tuples


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    reversed_digits = extract_digits(text)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text: max(map(float, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def base_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_redactions(spark, rows) -> list[tuple]:
    detected_df = detect_pii(documents(spark, rows))
    assert detected_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES, "spans"]
    return collect_tuples(
        detected_df.select("doc_id", redact_spans(F.col("text"), F.col("spans")))
    )


def test_base_spans_match_reference_patterns(spark, small_dir, tmp_path):
    parts = [*"@.-_+ (\n😀é07a", "a@b.c", "1.2.3.4", "256", "0255"]
    parts += ["+1 (437) 555-0689", "4111 1111 1111 1111"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(1500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.999.4.5.6.7",
        "1" * 400 + ".1.1.1",
    ]
    texts += [row.text for row in read_table(spark, small_dir, "documents").collect()]
    write_table(documents(spark, list(enumerate(texts))), str(tmp_path), "documents")

    actual = queries.personal_data(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, expected in zip(actual, map(base_spans, texts), strict=True):
        counts = Counter(span.split(":")[0] for span in expected)
        assert row.spans.startswith(",".join(expected))
        assert list(row[1:5]) == [counts[pii_type] for pii_type in REFERENCE_PATTERNS]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()


def test_weak_supervision_redacts_additional_pii_types_without_false_positives(spark):
    key = "9f3c1a7e5b2d4c6f8a0e1b3d5f7a9c2e"
    expected = {
        "Dear Maria Schmidt, welcome.": "Dear [NAME], welcome.",
        f'token = "{key}"': 'token = "[SECRET]"',
        "Call (437) 555-0123 today": "Call [LOCAL_PHONE] today",
        "Call +1 (437) 555-0123 today": "Call [PHONE] today",
        "SSN: 512-34-5678": "SSN: [NATIONAL_ID]",
        "😀 pay DE89 3704 0044 0532 0130 00.": "😀 pay [IBAN].",
        "We live at 12 Elm Street now": "We live at [ADDRESS] now",
        "a@b.org10.0.0.1 and x@y.de": "[EMAIL] and [EMAIL]",
        "+1 437 555 0123.4.5.6": "[PHONE]",
    }
    hard_negatives = [
        f"commit {key}",
        "Order 000-12-3456 and serial 123 456 7890",
        "Licensed under the Apache License in New York",
        "DE00 1111 2222 3333 4444 55",
        generate_text(300, 1),
    ]
    expected |= {text: text for text in hard_negatives}
    assert sorted(collect_redactions(spark, list(enumerate(expected)))) == list(
        enumerate(expected.values())
    )


def test_handles_long_repetitive_texts_duplicate_rows_and_null_ids(spark):
    repetitive_texts = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
        "Ab" * 150_000,
    ]
    unchanged = list(enumerate([*repetitive_texts, *EDGE_CASE_TEXTS], 10))
    rows = [
        (1, "a@b.c"),
        (1, "a@b.c"),
        (1, "to a@b.c"),
        (None, "1.2.3.4 "),
        (2, "x a@b.c " * 3000),
    ]
    rows += [(3, "a@b" + ".c" * 100_000)]
    assert Counter(collect_redactions(spark, rows + unchanged)) == Counter(
        [(1, "[EMAIL]"), (1, "[EMAIL]"), (1, "to [EMAIL]"), (None, "[IP] ")]
        + [(2, "x [EMAIL] " * 3000), (3, "[EMAIL]"), *unchanged]
    )


def test_redacting_many_spans_preserves_surrounding_text(spark):
    line = "\ufeffé😀\x00 " + "ka lo " * 8 + "{}\ufeff\n"
    assert collect_redactions(spark, [(1, line.format("a@b.c") * 30_000)]) == [
        (1, line.format("[EMAIL]") * 30_000)
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_redactions(spark, []) == []


def test_label_model_recovers_reliabilities_and_classifier_beats_majority_vote():
    rng = np.random.default_rng(1)
    y_true = rng.random(50_000) < 0.3
    # For each labeling function, the probabilities of voting -1, 0 and 1 on negative and positive
    # candidates. Identifiability requires three informative functions. The fourth votes randomly.
    vote_probs = np.array(
        [
            [[0.7, 0.28, 0.02], [0.02, 0.18, 0.8]],
            [[0.4, 0.55, 0.05], [0.05, 0.35, 0.6]],
            [[0.2, 0.7, 0.1], [0.1, 0.4, 0.5]],
            [[0.3, 0.4, 0.3], [0.3, 0.4, 0.3]],
        ]
    )
    cumulative_probs = vote_probs.cumsum(axis=2)[:, y_true.astype(int)]
    votes = (rng.random((4, len(y_true), 1)) > cumulative_probs).sum(axis=2).T - 1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(patterns, counts)
    assert model.share == pytest.approx(0.3, abs=0.03)
    assert model.reliability == pytest.approx(vote_probs, abs=0.07)
    weights = fit_span_classifier(patterns, np.zeros((len(patterns), 0)), counts)
    y_pred = np.column_stack([np.ones(len(votes)), votes > 0, votes < 0]) @ weights > 0
    assert np.mean(y_pred == y_true) > np.mean((votes.sum(axis=1) > 0) == y_true) + 0.04
