"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.

    spark-submit corpus_pipeline.py <input table directory> <new output directory>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length

from gridtally.llm.batches import apply_document_filter
from gridtally.llm.decontamination import mark_contaminated
from gridtally.llm.language import fit_language_model, identify_languages
from gridtally.llm.lines import drop_boilerplate_lines
from gridtally.llm.near_duplicates import mark_near_duplicates
from gridtally.llm.pieces import encode_pieces
from gridtally.llm.queries import load_vocabulary, read_table
from gridtally.scratch import clear_scratch, new_scratch_path, scratch_scope
from gridtally.session import build_session

MIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least 50% in one language, using a model fit on labelled rows.

    Null texts and texts without letters are dropped. If no document has a `lang`, all are dropped.
    """
    model = fit_language_model(docs)
    is_known = col("score") >= MIN_LANGUAGE_SHARE
    return apply_document_filter(
        docs, lambda texts: identify_languages(texts, model).filter(is_known)
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source and recompute `n_chars`. Empty documents are kept."""
    cleaned = apply_document_filter(
        docs, lambda texts: drop_boilerplate_lines(texts, col("source")), "source"
    )
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Rows with a null id or text are kept. Rows that share an id are kept or dropped together.
    """
    return apply_document_filter(
        docs, lambda texts: mark_near_duplicates(texts).filter("NOT is_duplicate")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table. Null texts are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return apply_document_filter(
        docs,
        lambda texts: mark_contaminated(texts, benchmark).filter("NOT contaminated"),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row with merge dropout. A null text yields null token ids."""
    encoded = encode_pieces(docs, load_vocabulary())
    n_tokens = array_size("token_ids").alias("n_tokens")
    return encoded.select("doc_id", "lang", "source", "token_ids", n_tokens)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "inputs", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder to write the token ids to")
    options = parser.parse_args()
    try:
        run(build_session(), options.inputs).write.parquet(options.output)
    finally:
        clear_scratch()


if __name__ == "__main__":
    main()
