"""Tests for number and CSV parsing against Python reference parsers. All input is synthetic."""

import math
import random

import pytest
from pyspark.sql import functions as F
from creditloom.functions.decisions import predict_status, format_percentage, verdict
from creditloom.functions.text import (
    WHITESPACE,
    is_invalid_number,
    parse_number,
    null_if_invalid,
)
from creditloom.sources.tables import local_table
from tests.support import collect_tuples


def random_texts(tokens: list[str], token_limit: int, count: int) -> list[str]:
    rng = random.Random(3)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(count)
    ]


def evaluate(spark, texts: list, *columns) -> list[tuple]:
    return collect_tuples(
        local_table(spark, [(text,) for text in texts], "text string").select(*columns)
    )


def reference_parse_number(text: str) -> tuple[float | None, bool]:
    stripped = text.strip(WHITESPACE)
    try:
        number = float(stripped or "nan")
    except ValueError:
        return None, True
    return (number if math.isfinite(number) else None), math.isinf(number)


def reference_parse_csv(text: str) -> list[list[str]] | None:
    """Return the fields of each CSV record, or None if a quoted field is unterminated."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for char in text.removeprefix("\ufeff") + "\n":
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += char.strip('"')
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields, state = [*fields, ""], "start"
        elif char in "\r\n":
            records += [fields] if raw_record.strip(" \t") else []
            fields, raw_record, state = [""], "", "start"
            continue
        else:
            fields[-1], state = fields[-1] + char, "plain"
        raw_record += char
    return None if state == "quoted" else records


def test_parse_number_matches_python_float(spark):
    texts = random_texts([*"0123999._eE+- \t\u00a0dx", "nan", "inf"], 7, 20_000)
    parsed = parse_number(F.col("text"))
    actual = evaluate(spark, texts, null_if_invalid(parsed), is_invalid_number(parsed))
    assert actual == [reference_parse_number(text) for text in texts]


@pytest.mark.parametrize(
    ("probability", "expected"),
    [
        (0.075, ("N", "Not approved", "7.50%")),
        (0.5, ("N", "Not approved", "50.00%")),
        (0.999999, ("Y", "Approved", "100.00%")),
        (1e-12, ("N", "Not approved", "0.00%")),
        (None, (None, None, None)),
    ],
)
def test_formats_probability_as_status_verdict_and_percentage(
    spark, probability, expected
):
    p = F.lit(probability).cast("double")
    assert evaluate(
        spark, [""], predict_status(p), verdict(p), format_percentage(p)
    ) == [expected]
