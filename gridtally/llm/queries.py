"""Queries that run each operator on a full table with its production settings.

The data directory contains `documents`, `pages`, `labels` and `benchmark` as `<table>.parquet`.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    crc32,
    length,
    regexp_replace,
    sha2,
    size,
)

from gridtally.llm.batches import configure_for_texts
from gridtally.llm.decontamination import mark_contaminated
from gridtally.llm.extraction.main_text import extract_main_text, fit_block_labeller
from gridtally.llm.language import fit_language_model, identify_languages
from gridtally.llm.lines import drop_boilerplate_lines
from gridtally.llm.near_duplicates import mark_near_duplicates
from gridtally.llm.pieces import PieceVocabulary, encode_pieces
from gridtally.llm.quality import judge_quality
from gridtally.llm.substrings import remove_repeated_passages
from gridtally.llm.urls import ALLOW, BLOCK, Rule, filter_urls
from gridtally.llm.warc.reader import read_warc
from gridtally.llm.warc.writer import write_warc
from gridtally.scratch import estimate_scan_bytes, new_scratch_path
from gridtally.session import scale_shuffle_partitions

PIECE_MODEL = "piece_bpe_32k.model"
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and scale the session's shuffle partitions to its size."""
    df = configure_for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")
    scale_shuffle_partitions(spark, estimate_scan_bytes(df))
    return df


def load_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the production tokenizer from `tokenizer_dir`, falling back to `$TOKENIZER_DIR`."""
    return PieceVocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with 25% of the documents held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~_is_held_out()))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id",
        _is_held_out(),
        "lang_pred",
        "score",
        size("languages").alias("n_languages"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    docs = read_table(spark, data_dir, "documents")
    return mark_near_duplicates(docs).select("doc_id", "class_id", "is_duplicate")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words found in an earlier document and hash the remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = sha2(regexp_replace("text", r"[\x09-\x0D]", " "), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and similarity."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", size("item_ids").alias("n_items"), "similarity"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using `URL_RULES`, falling back to its host's link graph scores."""
    verdicts = filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected using the base rules and its anomaly score."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = judge_quality(docs, labels)
    return verdicts.select(
        "doc_id", *stat_columns, "base_failed", "kept", "anomaly_score"
    )


def boilerplate_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines, detected per source, from each document."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_dropped_lines")


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back the record metadata."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_warc(pages, out_dir or new_scratch_path(spark, "warc"))
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    return read_warc(archives, columns)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document with BPE dropout and verify that its ids decode to the same text."""
    docs = read_table(spark, data_dir, "documents")
    encoded = encode_pieces(docs, load_vocabulary(tokenizer_dir), verify=True)
    n_tokens = array_size("token_ids").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "lossless")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_labeller(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2).alias("held_out")
