import pytest
from pyspark.sql.functions import concat

import corpus_pipeline
from gridtally.llm.pieces import decode_pieces
from gridtally.llm.queries import load_vocabulary
from gridtally.scratch import materialize
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    assign_text_ids,
    prose,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark, random, tmp_path):
    clean_texts = [prose(random, 120) for _ in range(8)]
    menu = prose(random, 60)
    item = prose(random, 30)
    texts = [
        f"{menu}\n{text}" if id < 4 else text for id, text in enumerate(clean_texts)
    ]
    # The third text is a near-duplicate of document 0 only after that document's menu is removed.
    texts += [
        None,
        "404 -- 500",
        f"{clean_texts[0]} more",
        f"{prose(random, 50)} {item}",
    ]
    rows = [(id, text, "xx", "site", 0) for id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame([(1, item)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), load_vocabulary()
    )
    assert collect_sorted(decoded_df, "doc_id", "text") == list(enumerate(clean_texts))


@pytest.mark.parametrize(
    "texts", [[], [*EDGE_CASE_TEXTS, (None, "no id"), (70, "twice"), (70, "twice")]]
)
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_preserves_columns(
    spark, small_dir, name, texts
):
    rows = [
        (id, text, None if id == 0 else "xx", None, None)
        for id, text in assign_text_ids(texts)
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA).coalesce(2)
    )
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, small_dir)
    )

    rows_with_letters = [row for row in rows if any(map(str.isalpha, row[1] or ""))]
    assert result_df.count() == len(
        rows_with_letters if name == "language_id" else rows
    )
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            concat("score", "class_id", "similarity") != "theirs" * 3
        ).isEmpty()
