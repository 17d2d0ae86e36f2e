"""Tests for word hashing against plain string operations."""

import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from earnspan.llm.batches import iter_text_slices
from earnspan.llm.words import split_words

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "abcdefgh", "é", "\x00", "\xa0", "😀", " ", " ", "\n", "\x0b"]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=40).map("".join), max_size=5
)


@settings(deadline=None)
@given(TEXTS)
def test_hashes_match_iff_words_are_equal(texts):
    expected = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    words = split_words(pa.array(texts, pa.string()))
    assert words.counts().tolist() == [len(doc_words) for doc_words in expected]
    all_words = [word for doc_words in expected for word in doc_words]
    assert (
        len(set(zip(all_words, words.hashes)))
        == len(set(all_words))
        == len(set(words.hashes))
    )

    for doc_words, n_repeated in zip(expected, words.repeated(2)):
        bigrams = list(zip(doc_words, doc_words[1:]))
        repeat_starts = [
            pos for pos, bigram in enumerate(bigrams) if Counter(bigrams)[bigram] > 1
        ]
        assert n_repeated == len(
            {pos + offset for pos in repeat_starts for offset in (0, 1)}
        )


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * 5000, None, "", "y" * 300, "z" * 300, "w"])
    slices = list(iter_text_slices(texts, 1000))
    assert len(slices) > 1
    assert [
        text for row_slice in slices for text in texts[row_slice].to_pylist()
    ] == texts.to_pylist()
