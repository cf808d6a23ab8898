"""Cluster near-duplicate documents using locality-sensitive hashing (LSH) with DartMinHash.

Two documents match if the weighted Jaccard similarity of their word shingles, weighted by count,
meets a threshold. A duplicate class is a connected component of the match graph. Buckets are never
expanded into all pairs or capped in size:

1. Exact duplicates are collapsed to one representative.
2. Each member of an LSH bucket is compared with the bucket's first member. This resolves
   near-duplicate groups of any size in linear time.
3. Buckets that still contain multiple classes, typically due to shared boilerplate, go through an
   exact prefix-filter join on their members' rarest shingles, which only pairs documents from
   different classes.

Every match is verified against all shingles of both texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    sha2,
    unhex,
    xxhash64,
)

from gridtally.llm.arrays import lengths_to_offsets
from gridtally.llm.batches import sanitize_text, with_arrow_columns
from gridtally.llm.components import connected_components
from gridtally.llm.darts import band_keys, dart_signatures
from gridtally.llm.groups import find_duplicate_groups, join_annotations
from gridtally.llm.words import Bags, shingle_bags, split_words, expand_weighted_tokens
from gridtally.scratch import materialize_lookup, broadcast_if_small, materialize

# Floating-point tolerance, so that a pair exactly at the threshold passes every bound.
_EPSILON = 1e-9
# Keep batches small: DartMinHash generates over a thousand darts even for a short text.
_SIGNATURE_BATCH_SIZE = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s ** band_width) ** bands. With
    the defaults, this false negative rate is 6e-5 at s = 0.8 and 3e-11 at s = 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_width: int = 6
    seed: int = 0

    def bags(self, texts: pa.Array) -> Bags:
        words = split_words(texts)
        return shingle_bags(words.hashes(), words.counts(), self.shingle_words)

    def sketch(self, texts: pa.Array) -> dict:
        """Return one LSH bucket per band for each text, or an empty list if it has no words."""
        bags = self.bags(texts)
        has_words = np.bincount(bags.owners, minlength=len(texts)) > 0
        signatures = dart_signatures(
            bags, len(texts), self.bands * self.band_width, self.seed
        )
        buckets = band_keys(signatures[has_words], self.bands).view(np.int64).ravel()
        return {
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(has_words * self.bands), buckets
            )
        }

    def tokenise(self, texts: pa.Array) -> dict:
        """Return one distinct token per shingle occurrence in each text."""
        doc_indices, tokens = expand_weighted_tokens(self.bags(texts))
        offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts)))
        return {"tokens": pa.ListArray.from_arrays(offsets, tokens.view(np.int64))}

    def suffices(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether token sets with these sizes and overlap meet the Jaccard threshold."""
        return overlap >= (self.threshold - _EPSILON) * (size + other_size - overlap)


def mark_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add `class_id` (the minimum id in the class) and `is_duplicate` (true for all other ids).

    Words are split on ASCII whitespace and compared without normalisation. A text shorter than one
    shingle matches only the same words, a text without words matches only identical text, and null
    text never matches. Rows that share an id are treated as one document that can match on any of
    their texts. Rows with a null id get a null `class_id` and are not marked as duplicates.
    """
    doc_id = col(id_column).cast("long")
    texts = docs.filter(doc_id.isNotNull() & col(text_column).isNotNull()).select(
        doc_id.alias("id"), sanitize_text(text_column).alias("text")
    )
    annotated_df, annotation_column = join_annotations(
        docs, _find_duplicate_classes(texts, config), {"id": doc_id}
    )
    class_id = coalesce(col(annotation_column)["class_id"], doc_id)
    output_columns = {
        "class_id": class_id,
        "is_duplicate": ~class_id.eqNullSafe(doc_id),
    }
    return annotated_df.withColumns(output_columns).drop(annotation_column)


def _find_duplicate_classes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the `id` and `class_id` of each document with at least one match."""
    hashed_df = texts.withColumn("digest", unhex(sha2("text", 256)))
    sketches = with_arrow_columns(
        hashed_df,
        config.sketch,
        [col("text")],
        "buckets array<long>",
        _SIGNATURE_BATCH_SIZE,
    )
    sketches = materialize(sketches.drop("text"))
    exact_duplicates = find_duplicate_groups(
        sketches.select("id", "digest"), "digest", "id", first=F.min("id")
    )
    exact_duplicates = materialize(exact_duplicates.filter(col("id") != col("first")))

    bucket_entries = sketches.join(
        broadcast_if_small(exact_duplicates), ["id", "digest"], "left_anti"
    ).select("id", explode("buckets").alias("bucket"))
    members = materialize(
        find_duplicate_groups(bucket_entries, "bucket", "id", first=F.min("id"))
    )
    candidate_docs = texts.join(
        materialize_lookup(members.select("id").distinct()), "id", "left_semi"
    )
    tokens = with_arrow_columns(
        candidate_docs, config.tokenise, [col("text")], "tokens array<long>"
    )
    tokens = materialize(tokens.drop("text"))

    candidate_pairs = members.filter(col("id") != col("first")).select(
        "id", col("first").alias("other")
    )
    edges = _verify_candidate_pairs(candidate_pairs, tokens, config).union(
        exact_duplicates.select("id", "first")
    )
    roots = materialize(connected_components(edges).toDF("id", "root"))

    unresolved_docs = tokens.join(
        materialize_lookup(_find_unresolved_members(members, roots)), "id"
    )
    cross_class_edges = _verify_candidate_pairs(
        _prefix_filter_pairs(unresolved_docs, config), tokens, config
    )
    root_merges = connected_components(cross_class_edges.select("root", "other_root"))
    return _assign_class_ids(roots, materialize(root_merges))


def _verify_candidate_pairs(
    pairs: DataFrame, tokens: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct (`id`, `other`) pairs that meet the similarity threshold."""
    other_tokens = tokens.toDF("other", "other_tokens")
    overlap = F.size(array_intersect("tokens", "other_tokens"))
    sizes = F.size("tokens"), F.size("other_tokens")
    # Wrap the overlap in explode() so it is computed once and not pushed into the join condition.
    return (
        pairs.distinct()
        .join(tokens, "id")
        .join(other_tokens, "other")
        .withColumn("overlap", explode(array(overlap)))
        .filter(config.suffices(col("overlap"), *sizes))
        .select(*pairs.columns)
    )


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `id` and `root` for members of buckets that may still contain cross-class matches."""
    members_with_roots = (
        members.filter(col("group_size") > 2)
        .join(broadcast_if_small(roots), "id", "left")
        .select("id", "bucket", coalesce("root", "id").alias("root"))
    )
    buckets = find_duplicate_groups(
        members_with_roots, "bucket", "id", mixed=F.min("root") != F.max("root")
    )
    return buckets.filter("mixed").select("id", "root").distinct()


def _prefix_filter_pairs(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate cross-class candidate pairs by prefix filtering, with no false negatives.

    With tokens ordered by ascending document frequency, the overlap of two documents is bounded by
    the shorter suffix starting at their first shared token. For a match, that token must be among
    the rarest in both, so frequent boilerplate tokens generate no pairs. The first join uses one
    row per token and class, which avoids generating pairs within a class.
    """
    size, suffix_size = col("size"), col("left")
    ranked_tokens = _rank_shared_tokens(docs)
    probe_prefixes = materialize(
        ranked_tokens.filter(config.suffices(suffix_size, size, suffix_size))
    )
    index_prefixes = probe_prefixes.filter(
        config.suffices(suffix_size, size, size)
    ).select(
        "token",
        col("id").alias("other"),
        *[col(name).alias(f"other_{name}") for name in ("root", "size", "left")],
    )
    other_size = col("other_size")
    other_suffix_size = col("other_left")
    class_bounds = index_prefixes.groupBy("token", "other_root").agg(
        F.min(other_size).alias("other_size"),
        F.max(other_suffix_size).alias("other_left"),
    )

    max_overlap = least(suffix_size, other_suffix_size)
    is_candidate = (other_size <= size) & config.suffices(max_overlap, size, other_size)
    return (
        probe_prefixes.join(class_bounds, "token")
        .filter((col("root") != col("other_root")) & is_candidate)
        .drop("other_size", "other_left")
        .join(index_prefixes, ["token", "other_root"])
        .filter(is_candidate)
        .select("id", "other", "root", "other_root")
    )


def _rank_shared_tokens(docs: DataFrame) -> DataFrame:
    """Return each document's shared tokens with their suffix size (`left`) in rarest-first order.

    Tokens that occur in exactly the same documents, typically a shared passage, are collapsed into
    one weighted representative.
    """
    doc_tokens = docs.select(
        "id", "root", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    token_groups = (
        doc_tokens.groupBy("token")
        .agg(count("*").alias("holders"), _set_hash("id").alias("holder_set"))
        .filter(col("holders") > 1)
        .groupBy("holders", "holder_set")
        .agg(F.min("token").alias("token"), count("*").alias("weight"))
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("holders"), "token")
    return doc_tokens.join(
        materialize_lookup(token_groups.drop("holder_set")), "token"
    ).select(
        "token",
        "id",
        "root",
        "size",
        F.sum("weight").over(frequency_window).alias("left"),
    )


def _set_hash(column: str) -> Column:
    """Return an order-independent aggregate hash of a group's values."""
    return F.sum(xxhash64(column).cast("decimal(20, 0)"))


def _assign_class_ids(roots: DataFrame, root_merges: DataFrame) -> DataFrame:
    """Apply the root merges and use each class's minimum id as its `class_id`."""
    remapped_df = roots.join(
        broadcast_if_small(root_merges.toDF("root", "merged")), "root", "left"
    )
    remapped_df = remapped_df.select("id", coalesce("merged", "root").alias("root"))
    members = remapped_df.union(root_merges).distinct()
    return find_duplicate_groups(members, "root", "id", class_id=F.min("id")).select(
        "id", "class_id"
    )
