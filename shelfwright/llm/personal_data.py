"""PII detection by weak supervision, using only native Spark expressions.

High-recall patterns generate candidates, and regex, gazetteer and context labeling functions vote on them. A single
aggregation counts the distinct evidence vectors in the corpus. From those counts, expectation-maximisation estimates
each labeler's reliability, and the resulting probabilistic labels train a classifier that is applied as a column
expression. No text is shuffled.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_sort,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    flatten,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from shelfwright.llm.documents import coalesce_empty
from shelfwright.llm.personal_kinds import (
    IMPERSONAL_CUES,
    KINDS,
    PiiKind,
    alternation_pattern,
)
from shelfwright.llm.weak_supervision import estimate_reliabilities, fit_logistic

LABELERS = ("regex", "gazetteer", "context")
# Positive and negative votes have separate reliabilities. Negative rules are more specific, so their prior is higher.
_ASSUMED_RELIABILITY = {"for": 0.85, "against": 0.98}

# Classifier features in addition to the kind and the votes: whether the candidate follows a quote, an assignment, or
# the end of a sentence.
_CONTEXT_PATTERNS = (r"[\"'«]\z", r"[:=]\W{0,3}\z", r"(?:\A|[.!?\n])\s*\z")
_CONTEXT_CHARS = 40


class SpanClassifier(NamedTuple):
    """Labeler reliabilities and a linear model with one bias per PII kind and one weight per evidence feature."""

    reliabilities: dict[str, float]
    biases: list[float]
    weights: list[float]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit the classifier on all candidates in `docs`, collecting at most one row per kind and evidence combination."""
    candidates = _with_candidates(docs).select(inline_outer("candidates"))
    evidence_counts = (
        candidates.groupBy("kind", "is_base", "evidence").count().collect()
    )
    rows = sorted((row for row in evidence_counts if row.kind is not None), key=str)
    kinds, counts = (
        np.array([row[name] for row in rows], np.int64) for name in ("kind", "count")
    )
    evidence = np.array([row.evidence for row in rows], float).reshape(
        -1, len(LABELERS) + len(_CONTEXT_PATTERNS)
    )
    labels = np.array([row.is_base for row in rows], float)
    priors = {
        f"{name} {polarity}": value
        for polarity, value in _ASSUMED_RELIABILITY.items()
        for name in LABELERS
    }
    votes = np.hstack(
        [evidence[:, : len(LABELERS)].clip(*bounds) for bounds in ((0, 1), (-1, 0))]
    )
    reliabilities, soft_labels = estimate_reliabilities(
        votes, kinds, labels, counts, np.array(list(priors.values()))
    )
    is_unlabeled = np.isnan(labels)
    features = np.hstack([np.eye(len(KINDS))[kinds], evidence])
    coefs = fit_logistic(
        features[is_unlabeled], soft_labels[is_unlabeled], counts[is_unlabeled]
    ).tolist()
    return SpanClassifier(
        dict(zip(priors, reliabilities.tolist())),
        coefs[: len(KINDS)],
        coefs[len(KINDS) :],
    )


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Return `doc_id`, `text` and PII `spans` (kind, start, end, is_base) per row, with spans sorted by kind and start.

    Offsets are zero-based code point positions, and ends are exclusive. Candidates of a base kind are accepted if and
    only if they pass that kind's rule. The classifier adds spans of other kinds that do not overlap a base span.

    Null text is treated as empty and has no spans. Rows with a null or duplicate doc_id are still processed. Other
    columns are ignored, and empty input produces empty output.
    """
    biases, weights, kind_names = (
        lit(values)
        for values in (
            classifier.biases,
            classifier.weights,
            [kind.name for kind in KINDS],
        )
    )

    def is_accepted(candidate: Column, base: Column) -> Column:
        terms = zip_with(
            candidate["evidence"], weights, lambda value, weight: value * weight
        )
        score = aggregate(
            terms, get(biases, candidate["kind"]), lambda acc, term: acc + term
        )
        overlaps = exists(
            base,
            lambda span: (span["start"] < candidate["end"])
            & (candidate["start"] < span["end"]),
        )
        return coalesce(candidate["is_base"], (score > 0) & ~overlaps)

    def to_span(candidate: Column) -> Column:
        offsets = [candidate[name].alias(name) for name in ("start", "end")]
        return struct(
            get(kind_names, candidate["kind"]).alias("kind"),
            *offsets,
            candidate["is_base"].isNotNull().alias("is_base"),
        )

    base_spans = F.filter("candidates", lambda candidate: candidate["is_base"])
    spans = _evaluate_once(
        base_spans,
        lambda base: F.filter(
            "candidates", lambda candidate: is_accepted(candidate, base)
        ),
    )
    return _with_candidates(docs).select(
        "doc_id", "text", transform(spans, to_span).alias("spans")
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its kind in brackets. Overlapping spans are merged into one placeholder."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = text.substr(acc["end"] + 1, span["start"] - acc["end"])
        segment = when(
            span["start"] >= acc["end"],
            concat(gap, lit("["), upper(span["kind"]), lit("]")),
        )
        return struct(
            concat_ws("", acc["text"], segment).alias("text"),
            greatest(acc["end"], span["end"]).alias("end"),
        )

    sorted_spans = array_sort(spans, lambda left, right: left["start"] - right["start"])
    initial = struct(lit("").alias("text"), lit(0).alias("end"))
    return aggregate(
        sorted_spans,
        initial,
        redact_span,
        lambda acc: concat(acc["text"], substr(text, acc["end"] + 1)),
    )


def _with_candidates(docs: DataFrame) -> DataFrame:
    hint_cols = {
        hint: f"hint_{index}"
        for index, hint in enumerate(dict.fromkeys(kind.hint for kind in KINDS))
    }
    texts = docs.select("doc_id", coalesce_empty().alias("text"))
    with_hints = texts.withColumns(
        {name: col("text").rlike(hint) for hint, name in hint_cols.items()}
    )
    per_kind = [
        when(col(hint_cols[kind.hint]), _find_candidates(col("text"), kind))
        for kind in KINDS
    ]
    return with_hints.select(
        "doc_id", "text", flatten(array_compact(array(*per_kind))).alias("candidates")
    )


def _find_candidates(text: Column, kind: PiiKind) -> Column:
    # Spark's regex extraction returns no offsets, so derive them from the cumulative lengths of matches and gaps.
    def build_candidate(match: Column, end: Column) -> Column:
        return struct(
            lit(KINDS.index(kind)).alias("kind"),
            (end - length(match["value"])).alias("start"),
            end.alias("end"),
            (
                kind.rule(match["value"]) if kind.rule else lit(None).cast("boolean")
            ).alias("is_base"),
            _build_evidence(match["value"], match["before"], kind).alias("evidence"),
        )

    def build_match(value: Column, gap: Column) -> Column:
        advance = (length(gap) + length(value)).alias("advance")
        return struct(
            value.alias("value"),
            substring(gap, -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
            advance,
        )

    def locate_matches(values: Column) -> Column:
        matches = zip_with(
            values, F.slice(split(text, kind.pattern), 1, size(values)), build_match
        )
        return when(
            size(values) > 0,
            _evaluate_once(
                matches,
                lambda items: zip_with(
                    items, _prefix_sums(items["advance"]), build_candidate
                ),
            ),
        )

    candidates = _evaluate_once(
        regexp_extract_all(text, lit(kind.pattern), 0), locate_matches
    )
    if kind.rule:
        return candidates
    # Candidates with no positive vote are treated as ordinary text.
    return F.filter(
        candidates,
        lambda candidate: array_contains(
            F.slice(candidate["evidence"], 1, len(LABELERS)), 1
        ),
    )


def _build_evidence(value: Column, left_context: Column, kind: PiiKind) -> Column:
    def vote(
        text: Column, positive_pattern: str | None, negative_pattern: str | None
    ) -> Column:
        positive_vote = (
            text.rlike(positive_pattern).cast("int") if positive_pattern else lit(0)
        )
        return (
            when(text.rlike(negative_pattern), -1).otherwise(positive_vote)
            if negative_pattern
            else positive_vote
        )

    def build_cue_pattern(words: str) -> str:
        return rf"(?iU)\b{alternation_pattern(words)}(?: (?:at|is|me|no|number|on|us))*\W{{0,4}}\z"

    return array(
        vote(value, kind.shape, kind.misshape),
        vote(value, kind.listed, kind.unlisted),
        vote(
            left_context,
            build_cue_pattern(kind.cues),
            build_cue_pattern(IMPERSONAL_CUES),
        ),
        *[left_context.rlike(pattern).cast("int") for pattern in _CONTEXT_PATTERNS],
    )


def _prefix_sums(numbers: Column) -> Column:
    # Use a stride-doubling (Hillis-Steele) scan: appending one sum at a time would copy the array once per element.
    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    return aggregate(
        sequence(lit(0), length(F.bin(size(numbers))) - 1), numbers, scan_step
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    # Spark re-evaluates an expression at every reference inside a lambda unless it is bound to a lambda variable.
    return transform(array(value), lambda bound: func(bound))[0]
