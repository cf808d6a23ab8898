from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from gridtally.llm import components as contraction
from gridtally.llm.components import connected_components
from gridtally.llm.darts import dart_signatures
from gridtally.llm.groups import find_duplicate_groups
from gridtally.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from gridtally.llm.queries import near_duplicate_classes, read_table
from gridtally.llm.words import Bags
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    assign_text_ids,
    prose,
    with_conflicting_columns,
    words_of,
)


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    """Compare all pairs and label each row with the minimum id in its connected component."""

    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )

    clusters = {id: id for id, _ in rows}
    bags = [
        (id, text, count_shingles(words_of(text)))
        for id, text in rows
        if None not in (id, text)
    ]
    for (id_a, text_a, bag_a), (id_b, text_b, bag_b) in combinations(bags, 2):
        overlap = sum(
            min(bag_a[key], bag_b[key]) for key in bag_a.keys() & bag_b.keys()
        )
        if text_a == text_b or (
            overlap and 9 * overlap >= 4 * (bag_a.total() + bag_b.total())
        ):
            low, high = sorted([clusters[id_a], clusters[id_b]])
            clusters = {
                id: low if label == high else label for id, label in clusters.items()
            }
    return collect_sorted([(id, clusters[id]) for id, _ in rows])


def apply_random_edits(random, text: str, n_edits: int) -> str:
    words = text.split()
    for i in random.sample(range(len(words)), n_edits):
        words[i] = prose(random, 1)
    return " ".join(words)


class SingleBucketHasher(SimilarityConfig):
    """Hashes every text to the same bucket, the worst case for LSH banding."""

    def sketch(self, texts):
        return {"buckets": [[0]] * len(texts)}


@pytest.mark.parametrize("scale", [0.3, 1, 40])
def test_signature_collision_rate_approximates_weighted_jaccard(scale):
    weights = np.random.default_rng(1).uniform(0.1, 3, (2, 60)) * scale
    bags = Bags(
        np.repeat([0, 2], 60),
        np.tile(np.arange(60, dtype=np.uint64), 2),
        weights.ravel(),
    )
    first, empty, second = dart_signatures(bags, 3, 4000, seed=0)
    jaccard = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (first == second).mean() == pytest.approx(jaccard, abs=0.025)
    assert first.all() and not empty.any()


def test_clusters_match_brute_force_on_documents_table(spark, small_dir):
    rows = collect_sorted(read_table(spark, small_dir, "documents"), "doc_id", "text")
    actual = collect_sorted(
        near_duplicate_classes(spark, small_dir), "doc_id", "class_id"
    )
    assert actual == brute_force_clusters(rows) != [(id, id) for id, _ in rows]


def test_edit_chains_large_clusters_and_edge_cases_match_brute_force(
    spark, random, any_plan
):
    template = prose(random, 150)
    boilerplate = prose(random, 80)
    chain = [prose(random, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(random, chain[-1], 1))
    long_text = prose(random, 60_000)
    texts = [
        *chain,
        *[
            apply_random_edits(random, template, random.randint(0, 4))
            for _ in range(80)
        ],
        *[f"{boilerplate} {prose(random, random.randint(6, 25))}" for _ in range(60)],
        *EDGE_CASE_TEXTS * 2,
        *[
            long_text,
            apply_random_edits(random, long_text, 50),
            long_text[:200_000],
            "ha " * 280,
            "ha " * 100,
            " one\n",
        ],
    ]
    random.shuffle(texts)
    texts += [
        (None, template),
        (900, chain[0]),
        (900, chain[0]),
        (900, "one"),
        (-(2**63), ""),
    ]
    marked_df = mark_near_duplicates(
        with_conflicting_columns(make_documents(spark, texts))
    )
    rows = collect_sorted(marked_df, "doc_id", "class_id", "is_duplicate", "root")
    expected = brute_force_clusters(assign_text_ids(texts))
    assert rows == [
        (id, cluster_id, id != cluster_id, "theirs") for id, cluster_id in expected
    ]


def test_finds_all_near_duplicates_when_texts_share_one_bucket(spark, random):
    shared = prose(random, 44)
    affixes = [prose(random, count) for count in (10, 11, 5, 5)]
    # With 40 shared shingles, Jaccard is exactly 0.8 for the first pair, just below for the second.
    texts = [
        "an unrelated first member",
        shared,
        f"{shared} {affixes[0]}",
        f"{affixes[1]} {shared}",
    ]
    texts += [
        apply_random_edits(random, base, 1)
        for base in [prose(random, 85) for _ in range(12)] * 5
    ]
    marked_df = mark_near_duplicates(make_documents(spark, texts), SingleBucketHasher())
    rows = collect_sorted(marked_df, "doc_id", "class_id")
    assert rows[:4] == [(0, 0), (1, 1), (2, 1), (3, 3)]
    assert rows == brute_force_clusters(assign_text_ids(texts))


def test_empty_table_has_no_clusters(spark):
    assert mark_near_duplicates(make_documents(spark, [])).collect() == []


def test_connected_components_on_long_path_and_large_star(spark, any_plan, monkeypatch):
    monkeypatch.setattr(contraction, "_EDGES_AT_ONCE", 100)
    path_df = spark.range(300).select("id", col("id") + 1)
    star_df = spark.range(1000, 4000).select("id", lit(2000).cast("long"))
    components = connected_components(path_df.union(star_df)).groupBy("root")
    stats_df = components.agg(F.min("node").alias("first"), F.count("*").alias("nodes"))
    assert collect_sorted(stats_df, "first", "nodes") == [(0, 301), (1000, 3000)]


def test_group_aggregates_are_attached_once_per_row_for_skewed_keys(spark):
    skewed_df = spark.range(3000).withColumn(
        "key", expr("if(id < 1000, -1, id DIV 1999 * id)")
    )
    groups = find_duplicate_groups(skewed_df, "key", "id", first=F.min("id")).groupBy(
        "group_size", "first"
    )
    assert collect_sorted(groups.count(), "*") == [(999, 1000, 999), (1000, 0, 1000)]
