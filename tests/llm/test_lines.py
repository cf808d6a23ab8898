from pyspark.sql.functions import col, lit

from gridtally.llm.lines import drop_boilerplate_lines
from gridtally.llm.urls import extract_host
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    uses_python_udf,
    with_conflicting_columns,
)

PAGES_SCHEMA = "doc_id long, source string, text string"


def test_drops_line_only_on_sites_where_frequency_exceeds_ratio(spark, any_plan):
    small_site = [
        (id, f"http://a.test/{id}", f"Menu\nown {id}\n\n  Menu\r") for id in range(3)
    ]
    large_site = [
        (id, "http://b.test/", f"own {id}" + "\nMenu" * 2 * (id < 13))
        for id in range(10, 16)
    ]
    pages_df = spark.createDataFrame(small_site + large_site, PAGES_SCHEMA)
    cleaned_df = drop_boilerplate_lines(
        pages_df, extract_host(col("source")), ratio=0.5
    )
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_dropped_lines") == [
        *[(id, f"own {id}\n", 2) for id in range(3)],
        *[(id, text, 0) for id, _, text in large_site],
    ]
    assert not uses_python_udf(cleaned_df)


def test_preserves_text_on_small_sites(spark):
    pages_df = spark.createDataFrame([(1, "a", "same"), (2, "a", "same")], PAGES_SCHEMA)
    assert (
        collect_sorted(drop_boilerplate_lines(pages_df, col("source")), "text")
        == [("same",)] * 2
    )


def test_handles_null_sites_null_ids_and_duplicate_rows(spark):
    long_text = "\n".join(f"ad\n{i}" for i in range(40_000))
    rows = [(1, None, "ad")] * 2 + [
        (1, None, "x\nad"),
        (None, None, long_text),
        (2, "s", "ad"),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGES_SCHEMA))
    cleaned_df = drop_boilerplate_lines(pages_df, col("source"))
    assert collect_sorted(cleaned_df, "doc_id", "text", "n_lines", "lines") == [
        (1, "", 1, "theirs"),
        (1, "", 1, "theirs"),
        (1, "x", 2, "theirs"),
        (2, "ad", 1, "theirs"),
        (None, long_text.replace("ad\n", ""), 80_000, "theirs"),
    ]


def test_edge_case_texts_and_empty_tables_are_unchanged(spark):
    for texts in (EDGE_CASE_TEXTS, []):
        cleaned_df = drop_boilerplate_lines(make_documents(spark, texts), lit("site"))
        assert collect_sorted(cleaned_df, "doc_id", "text") == list(enumerate(texts))
