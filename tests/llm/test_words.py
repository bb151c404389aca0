import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pastward.llm.tasks import iter_text_slices
from pastward.llm.words import PUNCTUATION, split_words
from tests.llm.corpus import spaced_words, words

TEXTS = st.lists(st.none() | st.text("abAB é.\n\x00K", max_size=40), max_size=6)


def _split_at_bounds(values, bounds):
    return [list(values[start:end]) for start, end in zip(bounds, bounds[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex_tokenization(texts):
    array = pa.array(texts, pa.string())
    for actual, reference_fn in (
        (split_words(array), spaced_words),
        (split_words(array, PUNCTUATION), words),
    ):
        tokens = [word.decode() for word in actual.strings().to_pylist()]
        assert _split_at_bounds(tokens, actual.bounds) == [
            reference_fn(text) for text in texts
        ]
        assert (
            len(set(zip(tokens, actual.hashes())))
            == len(set(tokens))
            == len(set(actual.hashes()))
        )


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None)
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, width):
    hashes, bounds = split_words(pa.array(texts, pa.string())).shingles(width)
    shingles_per_text = [
        [
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        ]
        for tokens in map(spaced_words, texts)
    ]
    assert np.diff(bounds).tolist() == [len(shingles) for shingles in shingles_per_text]
    all_shingles = [shingle for shingles in shingles_per_text for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_slices_cover_every_text_once():
    texts = pa.array(["x" * 900_000, None, "y" * 5_000_000, "", "z" * 2_000_000, "end"])
    slices = list(iter_text_slices(texts))
    assert len(slices) > 1
    assert [
        text for text_slice in slices for text in texts[text_slice].to_pylist()
    ] == texts.to_pylist()
