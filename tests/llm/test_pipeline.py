import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from shelfwright.llm.documents import filter_by_keep_flags
from shelfwright.workspace import scratch_table
from tests.llm.corpus import documents, generate_text
from tests.support.tables import assert_dataframe_rows

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        **dict.fromkeys(["text", "lang", "kept", "row"], pa.string()),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(corpus_dir, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path, monkeypatch):
    clean_texts = {n: generate_text(n, 200) for n in range(30)} | {
        30: generate_text(30, 30_000)
    }
    benchmark_text = generate_text("item", 20)
    expected_drops = {
        # Synthetic low-quality documents.
        "quality": {40: "#$%& " * 300, 41: None, 42: "", None: generate_text(43, 200)},
        "exact_dedup": {50: clean_texts[1].replace(" ", "  ", 1)},
        "near_dedup": {60: clean_texts[2] + " ta re", 61: "mi " + clean_texts[2]},
        "decontamination": {
            70: f"{generate_text(70, 100)} {benchmark_text} {generate_text(71, 100)}"
        },
    }
    rows = [
        (doc_id, text, "xx", "junk", "junk")
        for texts in (clean_texts, *expected_drops.values())
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[3]],
        labels=[(n, 1, 0) for n in range(12)],
        benchmark=[(0, benchmark_text)],
    )
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "scratch_table",
        lambda df: stage_outputs.append(scratch_table(df)) or stage_outputs[-1],
    )
    pieces = corpus_pipeline.run(spark, corpus_dir).collect()
    for (stage_name, _), result in zip(corpus_pipeline.STAGES[:-1], stage_outputs):
        rows = [row for row in rows if row[0] not in expected_drops[stage_name]]
        assert result.columns == list(SCHEMAS["documents"])
        assert_dataframe_rows(result, rows)
    assert {piece.doc_id for piece in pieces} == set(clean_texts)
    assert sum(piece.length for piece in pieces) == sum(
        {piece.doc_id: piece.doc_tokens for piece in pieces}.values()
    )


def test_filter_by_keep_flags_handles_nulls_and_duplicate_ids(spark):
    rows = [
        (1, None),
        (2, "gone"),
        (3, "b"),
        (3, "a"),
        (4, "twice"),
        (4, "twice"),
        (None, "no id"),
    ]
    docs = documents(spark, rows, "kept", "place")
    keep_flags = docs.selectExpr("doc_id", "doc_id is distinct from 2 as kept")
    assert_dataframe_rows(
        filter_by_keep_flags(docs, keep_flags),
        [(*row, "junk", "junk") for row in [(1, None), (3, "a"), (4, "twice")]],
    )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
