import hashlib

import pytest

from gridtally.llm import substrings
from gridtally.llm.queries import read_table, repeated_passage_removal
from gridtally.llm.substrings import remove_repeated_passages
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    assign_text_ids,
    prose,
    with_conflicting_columns,
    words_of,
)


def brute_force_deduplicate(rows: list[tuple], window: int = 13) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    first_doc_ids = {}
    for id, text in collect_sorted(rows):
        for ngram in get_ngrams(words_of(text)):
            first_doc_ids.setdefault(ngram, id)
    results = []
    for id, text in rows:
        words = words_of(text)
        starts = [
            i
            for i, ngram in enumerate(get_ngrams(words))
            if id not in (None, first_doc_ids[ngram])
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((id, len(words), len(removed_indices), remaining_words))
    return collect_sorted(results)


def collect_results(cleaned_df) -> list[tuple]:
    rows = cleaned_df.select("doc_id", "n_words", "n_removed", "text").collect()
    return collect_sorted([(*row[:3], words_of(row.text)) for row in rows])


def test_digests_match_brute_force_on_documents_table(spark, medium_dir):
    rows = collect_sorted(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    expected = [
        (*fields, hashlib.sha256(" ".join(remaining_words).encode()).hexdigest())
        for *fields, remaining_words in brute_force_deduplicate(rows)
    ]
    assert collect_sorted(repeated_passage_removal(spark, medium_dir), "*") == expected


@pytest.mark.parametrize("window", [1, 4, 13])
def test_overlapping_duplicates_and_edge_cases_match_brute_force(spark, random, window):
    passage = prose(random, 40)
    texts = [
        " ".join(random.choices("ab", k=random.randint(0, 90))) for _ in range(120)
    ]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        f"{passage} {passage}",
        f"{prose(random, 70_000)}\t{passage}\n",
    ]
    texts += [(None, passage), (500, passage), (500, passage), (500, prose(random, 40))]
    docs_df = with_conflicting_columns(make_documents(spark, texts))
    assert collect_results(
        remove_repeated_passages(docs_df, window=window)
    ) == brute_force_deduplicate(assign_text_ids(texts), window)


def test_skewed_minimisers_and_oversized_buckets_match_brute_force(
    spark, random, monkeypatch, any_plan
):
    monkeypatch.setattr(substrings, "_PACKING_BYTES", 1)
    passage = prose(random, 20)
    texts = [
        f"{prose(random, id % 4)} {passage} {prose(random, id % 3)}"
        for id in range(600)
    ]
    cleaned_df = remove_repeated_passages(
        make_documents(spark, texts), bucket_bytes=1000
    )
    assert collect_results(cleaned_df) == brute_force_deduplicate(
        assign_text_ids(texts)
    )


def test_keeps_passage_in_lowest_id_document_and_preserves_line_breaks(spark):
    docs_df = make_documents(spark, [(2, "x\ny a  b\tc z"), (1, "a b c\na b c")])
    cleaned_df = remove_repeated_passages(docs_df, window=3)
    assert collect_sorted(cleaned_df, "doc_id", "text") == [
        (1, "a b c\na b c"),
        (2, "x\ny z"),
    ]


def test_handles_empty_table(spark):
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
