from collections import Counter, defaultdict
from math import log2

import pytest

from shelfwright.llm.documents import read_corpus_table
from shelfwright.llm.kneser_ney import score_documents, train_language_model
from shelfwright.llm.quality import classify_quality, trusted_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

DOCUMENTS_SCHEMA = "doc_id bigint, lang string, text string"


def get_ngrams(text, order):
    data = b"\xff" * (order - 1) + (text or "").encode()
    return [data[i : i + order] for i in range(len(data) - order + 1)]


def build_reference_model(texts, order):
    counts, levels = (
        Counter(ngram for text in texts for ngram in get_ngrams(text, order)),
        {},
    )
    for length in range(order, 0, -1):
        n, discounts, counts_by_context = (
            Counter(counts.values()),
            [0],
            defaultdict(dict),
        )
        for k in (1, 2, 3):
            estimate = (
                k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                if n[k] and n[1] + n[2]
                else 0
            )
            discounts.append(estimate if 0 < estimate < k else k / 2)
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count
        levels[length], counts = (counts_by_context, discounts), Counter(
            ngram[1:] for ngram in counts
        )

    def probability(ngram):
        if not ngram:
            return 1 / 256
        counts_by_context, discounts = levels[len(ngram)]
        if not (next_counts := counts_by_context.get(ngram[:-1])):
            return probability(ngram[1:])
        count = next_counts.get(ngram[-1], 0)
        backoff_mass = sum(discounts[min(c, 3)] for c in next_counts.values())
        return (
            count - discounts[min(count, 3)] + backoff_mass * probability(ngram[1:])
        ) / sum(next_counts.values())

    return probability


def test_scores_match_reference_kneser_ney_model(spark, monkeypatch):
    monkeypatch.setattr("shelfwright.llm.byte_grams._SLICE_BYTES", 997)
    trusted_rows = [
        (
            n,
            ["xx", None][n % 2],
            generate_text(n, 40).title() if n % 2 else generate_text(n, 40),
        )
        for n in range(20)
    ] + [(20, "xx", None)]
    rows = [
        (n, ["xx", None, "untrained"][n % 3], text)
        for n, text in enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(40))]
        )
    ]
    model = train_language_model(
        spark.createDataFrame(trusted_rows, DOCUMENTS_SCHEMA), order=4
    )
    scores = score_documents(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), model, block_bytes=3_000
    )
    reference_models = {
        lang: build_reference_model(
            [row[2] for row in trusted_rows if row[1] == lang], 4
        )
        for _, lang, _ in rows[:3]
    }
    assert sum(
        reference_models["xx"](b"ta " + bytes([byte])) for byte in range(256)
    ) == pytest.approx(1)
    expected = {
        doc_id: -sum(
            log2(reference_models[lang](ngram)) for ngram in get_ngrams(text, 4)
        )
        for doc_id, lang, text in rows
    }
    assert dict(scores.select("doc_id", "bits").collect()) == pytest.approx(
        expected, rel=1e-5
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    predictions = classify_quality(
        docs,
        train_language_model(trusted_documents(docs, labels.filter("doc_id % 2 = 0"))),
    )
    held_out = predictions.join(labels.filter("doc_id % 2 = 1"), "doc_id").selectExpr(
        "quality", "int(kept) as kept"
    )
    keep_rates = dict(held_out.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.15


def test_handles_edge_cases_and_keeps_all_clean_documents(spark):
    clean_rows = [(n, "xx", generate_text(n, 200)) for n in range(30)]
    # Synthetic low-quality documents.
    expected_keep_flags = {
        (30, "xx", "#$%& " * 300): False,
        (31, "xx", None): False,
        (32, "zz", ""): False,
        (33, None, "#$%& " * 300): True,
        (34, "xx", "ünél " * 100): False,
        (35, "xx", f"{generate_text(35, 20)} ta ta ta ta"): True,
    }
    rows = [
        *clean_rows,
        clean_rows[0],
        (None, "xx", generate_text(99, 200)),
        *expected_keep_flags,
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'junk' as kept", "'junk' as block", "0 as quality"
    )
    labels = spark.createDataFrame(
        [(n % 12, 1, None) for n in range(14)] + [(30, None, 0), (None, 1, 0)],
        "doc_id long, quality int, toxic int",
    )
    result = classify_quality(
        docs, train_language_model(trusted_documents(docs, labels))
    )
    assert Counter(map(tuple, result.select("doc_id", "kept").collect())) == Counter(
        (row[0], expected_keep_flags.get(row, True)) for row in rows
    )


def test_rejects_short_low_quality_text_and_reports_applied_threshold(spark):
    clean_rows = [(n, "xx", generate_text(n, 200 if n < 40 else 8)) for n in range(80)]
    # Synthetic phone numbers and low-quality documents.
    phone_rows = [
        (n, "xx", f"{generate_text(n, 24)} 555-01{n} {n**25}") for n in range(80, 100)
    ]
    docs = spark.createDataFrame(
        [
            *clean_rows,
            *phone_rows,
            (100, "xx", "#$%& qz!"),
            (101, "xx", "ta re mi #$%& @@"),
        ],
        DOCUMENTS_SCHEMA,
    )
    rows = classify_quality(
        docs, train_language_model(docs.filter("doc_id < 100"))
    ).collect()
    assert {row.doc_id for row in rows if not row.kept} == {100, 101}
    assert all(row.kept == (row.perplexity <= row.threshold) for row in rows)
    thresholds = {row.doc_id: row.threshold for row in rows}
    assert thresholds[80] > thresholds[0]


def test_languages_without_trusted_text_fall_back_to_pooled_model(spark):
    clean_rows = [
        (n, ["xx", "rare", None][n % 3], generate_text(n, 200)) for n in range(45)
    ]
    # Synthetic low-quality documents.
    low_quality_rows = [
        (50 + n, lang, "#$%& " * 300) for n, lang in enumerate(["xx", "rare", None])
    ]
    docs = spark.createDataFrame(clean_rows + low_quality_rows, DOCUMENTS_SCHEMA)
    result = classify_quality(
        docs, train_language_model(docs.filter("lang = 'xx' and doc_id < 50"))
    )
    assert sorted(result.select("doc_id", "kept").collect()) == [
        (row[0], row in clean_rows) for row in clean_rows + low_quality_rows
    ]


def test_empty_input(spark):
    docs = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    assert classify_quality(docs, train_language_model(docs)).collect() == []


def test_duplicates_do_not_affect_other_predictions(spark):
    def classify_texts(texts):
        docs = documents(spark, list(enumerate(texts))).selectExpr("*", "'xx' as lang")
        labels = docs.filter("doc_id % 2 = 0").selectExpr(
            "doc_id", "1 as quality", "0 as toxic"
        )
        return sorted(
            classify_quality(
                docs, train_language_model(trusted_documents(docs, labels))
            ).collect()
        )

    # The last entry is a synthetic low-quality document.
    originals = [*(generate_text(n, 300) for n in range(41)), "#$%& " * 300]
    predictions_with_duplicates = classify_texts(originals + [originals[0]] * 400)
    assert [row.doc_id for row in predictions_with_duplicates if not row.kept] == [41]
    assert predictions_with_duplicates[: len(originals)] == classify_texts(originals)


def test_recall_stays_high_with_near_duplicates_in_training_data(spark, sample_dir):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    positive_labels = labels.filter("quality = 1 and toxic = 0").select(
        "doc_id", "quality", "toxic"
    )
    original = (
        docs.join(positive_labels, "doc_id")
        .filter("length(text) between 1500 and 2500")
        .orderBy("doc_id")
        .first()
    )
    near_duplicates = spark.createDataFrame(
        [(-n, original.lang, f"{original.text} {n}") for n in range(1, 1_000)],
        DOCUMENTS_SCHEMA,
    )
    all_docs = docs.select(*near_duplicates.columns).union(near_duplicates)
    trusted_docs = trusted_documents(
        all_docs,
        positive_labels.union(near_duplicates.selectExpr("doc_id", "1", "0")).filter(
            "doc_id % 2 = 0"
        ),
    )
    held_out = classify_quality(all_docs, train_language_model(trusted_docs)).join(
        positive_labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    assert (
        held_out.filter(held_out.lang == original.lang)
        .selectExpr("avg(int(kept))")
        .first()[0]
        > 0.97
    )
