import numpy as np
import pytest

from gridtally.llm.decontamination import MatchConfig, mark_contaminated
from gridtally.llm.queries import benchmark_contamination, read_table
from gridtally.llm.simhash import HammingIndex, WindowFingerprints
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    prose,
    with_conflicting_columns,
)


def make_benchmark(spark, texts: list):
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("width", [1, 14, 255, 256, 700])
def test_sliding_window_fingerprints_match_brute_force(width):
    hashes = np.random.default_rng(0).integers(0, 2**64, 1500, np.uint64)
    hashes[300:1100] = 2**64 - 1
    starts = np.arange(0, 1500 - width, 37)
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    expected = np.packbits(
        [2 * bits[i : i + width].sum(axis=0) > width for i in starts]
    )
    assert (
        WindowFingerprints(hashes, width).at(starts, width) == expected.view(np.uint64)
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_radius_search_matches_brute_force(radius, random):
    indexed = np.random.default_rng(0).integers(0, 2**64, 300, np.uint64)
    masks = [
        sum(1 << bit for bit in random.sample(range(64), n % 12)) for n in range(3000)
    ]
    probes = np.repeat(indexed, 10) ^ np.array(masks, np.uint64)
    actual = {
        pair
        for batch in HammingIndex(indexed, radius).search(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ indexed) <= radius))
    )


def test_contamination_counts_match_substring_search(spark, medium_dir):
    items = [row.text for row in read_table(spark, medium_dir, "benchmark").collect()]
    docs = collect_sorted(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    expected = [(id, sum(item in text for item in items)) for id, text in docs]
    assert any(count for _, count in expected)
    assert (
        collect_sorted(benchmark_contamination(spark, medium_dir), "doc_id", "n_items")
        == expected
    )


def test_detects_items_across_lengths_and_offsets(spark, random):
    items = [prose(random, length) for length in [*range(2, 70), 130, 400]]
    texts = [
        f"{prose(random, offset)} {item} {prose(random, offset % 2)}"
        for item in items
        for offset in range(9)
    ]
    benchmark_df = make_benchmark(spark, items)
    marked_df = mark_contaminated(
        make_documents(spark, texts), benchmark_df, block_bytes=9000
    )
    assert collect_sorted(marked_df, "doc_id", "item_ids", "similarity") == [
        (id, [id // 9], 1.0) for id in range(len(texts))
    ]


def test_detects_minor_edits_but_not_shuffled_text_or_short_excerpts(spark, random):
    words = prose(random, 60).split()
    passages = [
        ["“" + word.upper() + "”,\n" for word in words],
        [*words[:30], "changed", *words[31:]],
        random.sample(words, len(words)),
        words[:20],
    ]
    texts = [
        f"{prose(random, 50_000)} {' '.join(passage)} {prose(random, 50)}"
        for passage in passages
    ]
    marked_df = mark_contaminated(
        make_documents(spark, texts), make_benchmark(spark, [" ".join(words)])
    )
    assert collect_sorted(marked_df, "doc_id", "similarity") == [
        (0, 1),
        (1, 51 / 61),
        (2, 0),
        (3, 0),
    ]


def test_similarity_uses_passage_length_after_insertions_and_deletions(spark, random):
    words = prose(random, 100).split()
    passages = [
        [*words[:94], "three", "more", "words", *words[94:]],
        [*words[:91], *words[94:]],
        words[:88],
        words[:70],
    ]
    texts = [
        f"{prose(random, 30)} {' '.join(passage)} {prose(random, 30)}"
        for passage in passages
    ]
    benchmark_df = make_benchmark(spark, [" ".join(words)])
    marked_df = mark_contaminated(
        make_documents(spark, texts), benchmark_df, MatchConfig(radius=11)
    )
    assert collect_sorted(marked_df, "doc_id", "similarity") == [
        (0, 92 / 103),
        (1, 89 / 100),
        (2, 84 / 96),
        (3, 0),
    ]


def test_handles_edge_case_rows(spark, random, any_plan):
    item = prose(random, 20)
    null_id_item = prose(random, 20)
    items = [None, "", "?!", (5, item), (5, item), (6, item), (None, null_id_item)]
    benchmark_df = make_benchmark(spark, items)
    texts = [
        *EDGE_CASE_TEXTS,
        (50, item),
        (50, item),
        (50, "clean"),
        (51, null_id_item),
        (None, item),
    ]
    marked_df = mark_contaminated(
        with_conflicting_columns(make_documents(spark, texts)),
        with_conflicting_columns(benchmark_df),
    )
    rows = collect_sorted(marked_df, "doc_id", "contaminated", "item_ids")
    assert rows[: len(EDGE_CASE_TEXTS)] == [
        (id, False, []) for id in range(len(EDGE_CASE_TEXTS))
    ]
    assert rows[len(EDGE_CASE_TEXTS) :] == [
        (50, False, []),
        *[(50, True, [5, 6])] * 2,
        (51, True, []),
        (None, True, [5, 6]),
    ]


def test_handles_empty_tables(spark):
    assert (
        mark_contaminated(
            make_documents(spark, []), make_benchmark(spark, ["a b"])
        ).collect()
        == []
    )
    marked_df = mark_contaminated(
        make_documents(spark, ["a b"]), make_benchmark(spark, [])
    )
    assert collect_sorted(marked_df, "contaminated") == [(False,)]
