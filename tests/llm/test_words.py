from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import words as module
from gridtally.llm.arrays import slice_by_budget
from gridtally.llm.words import (
    split_normalised_words,
    find_repeated_windows,
    shingle_bags,
    split_words,
)
from tests.llm.made_up import words_of

texts = st.lists(
    st.text("ab\x00é漢 \t\n\r\v\f\xa0", max_size=60), min_size=1, max_size=6
)


@given(texts)
@settings(deadline=None)
def test_words_and_hashes_match_reference_tokeniser(texts):
    words = split_words(pa.array(["cut off", *texts])[1:])
    assert [text.decode().split(" ")[:-1] for text in words.texts().to_pylist()] == [
        words_of(text) for text in texts
    ]
    tokens = [word for text in texts for word in words_of(text)]
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


@given(texts)
@settings(deadline=None)
def test_shingles_are_weighted_by_their_counts(texts):
    words = split_words(pa.array(texts))
    bags = shingle_bags(words.hashes(), words.counts(), 3)
    for doc_index, tokens in enumerate(map(words_of, texts)):
        counts = Counter(
            tuple(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, bool(tokens)))
        )
        assert sorted(bags.weights[bags.owners == doc_index]) == sorted(counts.values())


def test_normalisation_lowercases_and_strips_punctuation():
    texts = pa.array(["“Élan,” said No.7—twice"])
    assert split_normalised_words(texts).texts().to_pylist() == [
        "élan said no 7 twice ".encode()
    ]
    assert split_normalised_words(texts, keep_digits=False).counts().tolist() == [4]


def test_find_repeated_windows_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        module, "window_hashes", lambda hashes, width: np.zeros_like(hashes)
    )
    words = split_words(pa.array(["a b a b c"]))
    _, labels = find_repeated_windows(words, words.windows(2)[1], 2)
    assert labels.tolist() == [0, 1, 0, 2]


def test_slices_stay_within_budget_unless_one_item_exceeds_it():
    slices = slice_by_budget(np.array([2, 2, 9, 1, 1, 3]), 4)
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]
