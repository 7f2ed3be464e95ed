import duckdb

from shelfwright.llm.exact_duplicates import exact_duplicates
from shelfwright.llm.queries import find_exact_duplicates
from shelfwright.llm.queries_sql import EXACT_DUPLICATE_GROUPS
from tests.llm.corpus import documents, generate_text
from tests.support.plans import get_query_plan
from tests.support.tables import assert_dataframe_rows


def test_duplicate_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_dataframe_rows(
            find_exact_duplicates(spark, sample_dir),
            conn.sql(EXACT_DUPLICATE_GROUPS).fetchall(),
        )


def test_deduplicates_across_refinement_levels_and_edge_cases(spark):
    long_text = generate_text(0, 50_000)
    expected = {
        (1, long_text + "a"): (1, 2, True),
        (2, long_text + "b"): (2, 1, True),
        (3, long_text.replace(" ", "\n\t") + "a"): (1, 2, False),
        (4, "ab"): (4, 1, True),
        (5, "cd"): (5, 1, True),
        (6, " ab"): (6, 1, True),
        (7, None): (7, 2, True),
        (8, ""): (7, 2, False),
        (9, "a b"): (9, 1, True),
        (None, "a b"): (10, 3, False),
        (None, "nobody's"): (None, 1, False),
        (10, "a b"): (10, 3, True),
    }
    rows = [*expected, (10, "a b")]
    result = exact_duplicates(
        documents(spark, rows, "kept", "keep_id", "_length", "_text")
    )
    assert_dataframe_rows(result, [(row[0], *expected[row]) for row in rows])
    assert "Python" not in get_query_plan(result) and "Arrow" not in get_query_plan(
        result
    )


def test_empty_input(spark):
    assert exact_duplicates(documents(spark, [])).collect() == []
