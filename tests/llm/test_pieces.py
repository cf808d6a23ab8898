import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit, xxhash64

from gridtally.llm.arrays import splitmix64
from gridtally.llm.pieces import decode_pieces, encode_pieces, is_merge_dropped
from gridtally.llm.queries import (
    PIECE_MODEL,
    load_vocabulary,
    piece_round_trip,
    read_table,
)
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)

TRICKY = ["  two  spaces ", " " * 150 + "x", "<s></s><unk><0x41>"]
TRICKY += ["=" * 99, "a;\r\n}\r\n", "𐍈\U0010ffff"]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def processor():
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def brute_force_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode the whole text with BPE-dropout, rescanning all adjacent pairs after each step."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁")))
    dropped = set()
    while True:
        candidates = [
            (-processor.get_score(piece_id), offset, piece_id, i)
            for i, ((offset, left), (_, right)) in enumerate(zip(symbols, symbols[1:]))
            if (piece_id := processor.piece_to_id(left + right))
            and (offset, piece_id) not in dropped
        ]
        if not candidates:
            return [processor.piece_to_id(symbol) for _, symbol in symbols]
        _, offset, piece_id, i = min(candidates)
        if is_merge_dropped(splitmix64(np.array([key]), offset), piece_id, dropout):
            dropped.add((offset, piece_id))
        else:
            symbols[i : i + 2] = [(offset, processor.id_to_piece(piece_id))]


def test_token_ids_match_sentencepiece_without_dropout(
    spark, random, small_dir, vocabulary, processor
):
    texts = [row.text for row in read_table(spark, small_dir, "documents").collect()]
    texts += [*EDGE_CASE_TEXTS[1:], *TRICKY, prose(random, 300).replace(" ", "")]
    encoded_df = encode_pieces(make_documents(spark, texts), vocabulary, dropout=0)
    assert collect_sorted(encoded_df, "doc_id", "token_ids") == list(
        enumerate(processor.encode(texts))
    )


@pytest.mark.parametrize("dropout", [0.1, 0.6, 1])
def test_bpe_dropout_matches_brute_force(spark, random, vocabulary, processor, dropout):
    texts = [
        "the internationalisation of things",
        prose(random, 25),
        "thethingsing" * 9,
        " " * 70,
    ]
    encoded_df = encode_pieces(
        make_documents(spark, texts), vocabulary, dropout=dropout, seed=3
    )
    keyed_df = encoded_df.select("text", xxhash64(lit(3), "doc_id"), "token_ids")
    for text, key, ids in keyed_df.collect():
        assert ids == brute_force_encode(processor, text, key, dropout)


def test_segmentations_vary_with_seed_and_id_but_not_with_partitioning(
    spark, vocabulary
):
    docs_df = make_documents(spark, ["the same words again and again " * 20] * 6)
    baseline, repartitioned, reseeded = (
        collect_sorted(encode_pieces(df, vocabulary, seed=seed), "doc_id", "token_ids")
        for df, seed in [(docs_df, 0), (docs_df.repartition(5), 0), (docs_df, 1)]
    )
    assert baseline == repartitioned
    assert len({tuple(ids) for _, ids in baseline + reseeded}) == 12


def test_encode_decode_round_trip_is_lossless(spark, random, vocabulary, processor):
    texts = [
        *EDGE_CASE_TEXTS,
        *TRICKY,
        "▁mark ▁ ▁▁",
        prose(random, 60_000),
        (None, "a b"),
        (None, "a b"),
    ]
    encoded_df = encode_pieces(
        with_conflicting_columns(make_documents(spark, texts)), vocabulary, dropout=0.3
    )
    rows = decode_pieces(encoded_df, vocabulary, text_column="decoded").collect()
    assert len(rows) == len(texts)
    assert all(row.decoded == row.text for row in rows)
    assert all(processor.decode(row.token_ids) == row.text for row in rows if row.text)


def test_round_trip_is_lossless_on_documents_table(spark, small_dir):
    counts_df = piece_round_trip(spark, small_dir).groupBy("lossless").count()
    assert collect_sorted(counts_df, "*") == [
        (True, read_table(spark, small_dir, "documents").count())
    ]


def test_decode_handles_special_and_invalid_ids_and_empty_tables(
    spark, vocabulary, processor
):
    word_id = processor.piece_to_id("▁the")
    lead_byte_id = processor.piece_to_id("<0xC3>")
    tokens_df = spark.createDataFrame(
        [([1, word_id, None, -4, 10**6, lead_byte_id, 2],)], "token_ids array<int>"
    )
    assert collect_sorted(decode_pieces(tokens_df, vocabulary), "text") == [
        ("the\ufffd",)
    ]
    empty_df = encode_pieces(make_documents(spark, []), vocabulary)
    assert decode_pieces(empty_df, vocabulary).collect() == []
