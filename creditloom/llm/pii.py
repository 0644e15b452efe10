"""Detect and redact personal data (PII) by weak supervision, using only DataFrame functions.

Labelers vote on every candidate span in the corpus (`pii_labelers`). Spark counts the vote
patterns, expectation-maximisation estimates each labeler's reliability from those counts, and the
resulting soft labels train a span classifier for each PII type (`label_model`). The classifier is
a column expression.
"""

import codecs
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditloom.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_texts,
    bind_once,
    with_findings,
)
from creditloom.llm.label_model import fit_span_classifier
from creditloom.llm.pii_labelers import CONTEXT_CHARS, PII_TYPES, LABELERS, PiiType
from creditloom.sources.storage import Workspace, materialize

# Classifier features in addition to the votes, as regexes on the text before a candidate.
CONTEXT_FEATURE_PATTERNS = {
    "is_assigned": r"""[:=]\s*["']?\z""",
    "is_enclosed": r"""["'(<\[]\z""",
    "opens_sentence": r"([.!?]\s|\n)\s*\z",
}


def detect_pii(
    docs: DataFrame,
    min_probability: float = 0.5,
    pii_types: Sequence[PiiType] = PII_TYPES,
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "spans",
) -> DataFrame:
    """Add `spans_col`, an array of each document's PII spans in text order.

    A span has `start` and `end` (0-based code points, end exclusive), `kind`, `probability`, and
    `covered`, the maximum end of the preceding spans. Validated matches of base types are always
    reported, even if they overlap. The classifier adds candidates of other types that reach
    `min_probability`, unless they lie within spans already reported.

    Null and empty texts have no spans, and long texts are not truncated. Every row is returned.
    Rows with the same id and text, including null ids, get the same spans and count once in
    training. Empty input returns no rows, and other columns pass through regardless of name.
    """
    with Workspace(docs.sparkSession, "personal-data") as work:
        candidates = work.store(find_candidate_spans(docs, pii_types, id_col, text_col))
        scored = candidates.withColumn(
            "probability", _fit_classifier(candidates, pii_types)
        )

        is_base = F.col("kind").isin(
            [pii_type.name for pii_type in pii_types if pii_type.base]
        )
        meets_threshold = F.col("probability") >= min_probability
        accepted = F.when(is_base, F.col("regex") > 0).otherwise(meets_threshold)
        span_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
            "start", F.desc("end"), ~is_base, "kind"
        )
        covered = F.max("end").over(
            span_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        span = F.struct("start", "covered", "end", "kind", "probability")
        spans = materialize(
            scored.filter(accepted)
            .withColumn("covered", F.coalesce(covered, F.lit(0)))
            .filter(is_base | (F.col("end") > F.col("covered")))
            .groupBy(*DOCUMENT_KEY)
            .agg(F.sort_array(F.collect_list(span)).alias("found"))
        )
    return with_findings(
        docs, spans, id_col, text_col, lambda findings: {spans_col: findings}
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its PII type, such as `[EMAIL]`.

    Overlapping spans are merged into the first span's placeholder. A null text stays null. Runtime
    is linear in the text length, regardless of the number of spans.
    """

    # Slice fixed-width UTF-32, because finding an offset in UTF-8 requires a scan from the start.
    def redact(utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_points = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), code_points), "UTF-32")

        def redact_segment(span: Column) -> Column:
            prefix = slice_text(span["covered"], span["start"])
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= span["covered"], F.concat(prefix, placeholder)
            )

        suffix = slice_text(
            F.array_max(spans["end"]), F.shiftright(F.length(utf32_text), 2)
        )
        return F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)

    return F.when(
        F.size(spans) > 0, bind_once(F.encode(text, "UTF-32"), redact)
    ).otherwise(text)


def find_candidate_spans(
    docs: DataFrame,
    pii_types: Sequence[PiiType] = PII_TYPES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find each PII type's leftmost non-overlapping matches, with offsets, votes and features."""
    text = F.col("text")
    by_hint = groupby(
        sorted(pii_types, key=lambda pii_type: pii_type.hint),
        lambda pii_type: pii_type.hint,
    )
    searches = [
        F.when(
            text.rlike(hint),
            F.concat(*[_extract_matches(text, pii_type) for pii_type in group]),
        )
        for hint, group in by_hint
    ]
    exploded = F.posexplode(F.flatten(F.array_compact(F.array(*searches)))).alias(
        "number", "match"
    )
    matches = select_keyed_texts(docs, id_col, text_col).select(*DOCUMENT_KEY, exploded)
    matches = matches.select(*DOCUMENT_KEY, "number", "match.*").dropna(subset="span")

    span = F.col("span")
    left_context = F.col("before")
    vote_exprs = [
        F.when(
            F.col("kind") == pii_type.name, F.array(*pii_type.votes(span, left_context))
        )
        for pii_type in pii_types
    ]
    labeled = matches.withColumn("votes", F.coalesce(*vote_exprs)).select(
        *DOCUMENT_KEY,
        *("number", "kind", "gap"),
        F.length(span).alias("length"),
        *[
            F.col("votes")[index].alias(labeler)
            for index, labeler in enumerate(LABELERS)
        ],
        *[
            left_context.rlike(pattern).cast("int").alias(feature)
            for feature, pattern in CONTEXT_FEATURE_PATTERNS.items()
        ],
    )
    # Matches and gaps cover the text exactly, so a running sum of their lengths gives the offsets.
    offset_window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    return (
        labeled.distinct()
        .withColumn(
            "end", F.sum(F.col("gap") + F.col("length")).over(offset_window).cast("int")
        )
        .withColumn("start", F.col("end") - F.col("length"))
        .drop("number", "gap", "length")
    )


def _extract_matches(text: Column, pii_type: PiiType) -> Column:
    """Return each match with its preceding gap. The trailing gap has a null `span`."""

    def build_match(span: Column, gap: Column) -> Column:
        return F.struct(
            F.lit(pii_type.name).alias("kind"),
            span.alias("span"),
            F.length(gap).alias("gap"),
            F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
        )

    spans = F.regexp_extract_all(text, F.lit(pii_type.pattern), 0)
    gaps = F.split(text, pii_type.pattern)
    return F.when(
        text.rlike(pii_type.pattern), F.zip_with(spans, gaps, build_match)
    ).otherwise(F.array())


def _fit_classifier(candidates: DataFrame, pii_types: Sequence[PiiType]) -> Column:
    """Train on all candidates and return a column with each candidate's PII probability."""
    # Collects at most 3 ** len(LABELERS) * 2 ** len(CONTEXT_FEATURE_PATTERNS) rows per PII type.
    pattern_counts = sorted(
        candidates.groupBy("kind", *LABELERS, *CONTEXT_FEATURE_PATTERNS)
        .count()
        .collect()
    )
    features = [
        F.lit(1),
        *[(F.col(labeler) > 0).cast("int") for labeler in LABELERS],
        *[(F.col(labeler) < 0).cast("int") for labeler in LABELERS],
        *map(F.col, CONTEXT_FEATURE_PATTERNS),
    ]
    margins = []
    for pii_type in pii_types:
        type_rows = np.array(
            [row[1:] for row in pattern_counts if row.kind == pii_type.name], np.int64
        )
        type_rows = type_rows.reshape(
            -1, len(LABELERS) + len(CONTEXT_FEATURE_PATTERNS) + 1
        )
        votes, context_features, counts = np.hsplit(type_rows, [len(LABELERS), -1])
        weights = fit_span_classifier(votes, context_features, counts.ravel()).tolist()
        margin = reduce(
            add,
            [
                feature * weight
                for feature, weight in zip(features, weights, strict=True)
            ],
        )
        margins.append(F.when(F.col("kind") == pii_type.name, margin))
    return 1 / (1 + F.exp(-F.coalesce(*margins)))
