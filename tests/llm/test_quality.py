from collections import Counter

import numpy as np
import pytest

from gridtally.llm.isolation_forest import IsolationForest
from gridtally.llm.quality import DEFAULT_THRESHOLD, calibrate_threshold, judge_quality
from gridtally.llm.queries import quality_verdicts, read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    collect_sorted,
    assign_text_ids,
    prose,
    with_conflicting_columns,
    words_of,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"


def brute_force_quality_metrics(id: int, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_indices = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * len(repeat_indices) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeat_indices),
        failed,
    )


def test_metrics_match_brute_force_on_documents_table(spark, medium_dir):
    docs = collect_sorted(read_table(spark, medium_dir, "documents"), "doc_id", "text")
    assert collect_sorted(quality_verdicts(spark, medium_dir), *BASE_COLUMNS) == [
        brute_force_quality_metrics(*d) for d in docs
    ]


def test_verdicts_agree_with_held_out_labels(spark, medium_dir):
    docs_df, labels_df = (
        read_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    scored_df = judge_quality(docs_df, labels_df.filter("doc_id % 2 = 0"))
    rows = scored_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").collect()
    assert (
        np.mean([row.kept for row in rows if row.quality and not row.base_failed])
        > 0.97
    )
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1


def test_handles_edge_case_rows_and_base_rule_boundaries(spark, random):
    phrase = prose(random, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        prose(random, 9),
        prose(random, 10),
        prose(random, 80_000),
    ]
    texts += [f"{phrase} {prose(random, count)} {phrase}" for count in (39, 40)]
    texts += [(None, phrase * 3), (70, phrase), (70, phrase), "#|> a\n \n \n"]
    labels_df = spark.createDataFrame(
        [(None, 1), (11, None), (12, 1), (12, 0), (14, 1)], LABELS_SCHEMA
    )
    scored_df = judge_quality(
        with_conflicting_columns(make_documents(spark, texts)),
        with_conflicting_columns(labels_df),
    )
    assert collect_sorted(scored_df, *BASE_COLUMNS) == collect_sorted(
        [brute_force_quality_metrics(*row) for row in assign_text_ids(texts)]
    )
    assert scored_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


@pytest.mark.parametrize("copies", [0, 1, 5])
def test_identical_unlabelled_documents_are_not_anomalous(spark, random, copies):
    docs_df = make_documents(spark, [prose(random, 50)] * copies)
    scored_df = judge_quality(docs_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert collect_sorted(scored_df, "anomaly_score", "kept") == [(0.5, True)] * copies


def test_outliers_have_the_highest_scores():
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(500, 3)), [[9, 9, 0], [0, -9, 9]]]
    )
    scores = IsolationForest.fit(points, trees=100, sample_size=256, seed=0).scores(
        points
    )
    assert set(np.argsort(scores)[-2:]) == {500, 501}
    assert np.median(scores) < 0.5 < scores[-1]


def test_threshold_minimises_misclassifications(spark):
    rows = [
        (0.3, True),
        (0.4, False),
        (0.5, True),
        (0.5, True),
        (0.7, False),
        (0.8, False),
    ]
    labelled_df = spark.createDataFrame(rows, "score double, good boolean")
    assert calibrate_threshold(
        labelled_df.selectExpr("score - 0.2", "good")
    ) == pytest.approx(0.4)
    assert calibrate_threshold(labelled_df.filter("good")) == DEFAULT_THRESHOLD
