"""Test the operators' array primitives against pure Python reference implementations."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartlake.llm import golomb
from cartlake.llm.arrays import (
    PADDING,
    HashTable,
    hash_spans,
    mix64,
    lengths_to_offsets,
    pack,
    unpack,
)
from cartlake.llm.perfect_hash import PerfectHash
from cartlake.llm.segments import maximal_segments
from cartlake.llm.storage import resolve_arrow_path
from cartlake.llm.suffix_array import Patterns, suffix_array
from cartlake.llm.words import PUNCTUATION_TRANSLATION, WHITE_SPACE_TRANSLATION, Words
from tests.llm.corpus import deterministic_settings


@deterministic_settings
@given(
    st.lists(
        st.builds(
            lambda size, suffix: b"x" * size + suffix,
            st.integers(0, 40),
            st.binary(max_size=2),
        ),
        max_size=30,
    )
)
def test_span_hashes_are_equal_iff_spans_are_equal(spans):
    spans = spans + spans[::2]
    offsets = lengths_to_offsets([len(span) for span in spans])
    hashes = hash_spans(b"".join([*spans, PADDING]), offsets[:-1], offsets[1:]).tolist()
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(spans, hashes)))


@deterministic_settings
@given(st.lists(st.text("aZ9é_ \n\x0b\x1c\x85", max_size=20), max_size=5))
def test_word_splitting_matches_regex(texts):
    patterns = {
        WHITE_SPACE_TRANSLATION: r"[^\x20\x09-\x0D]+",
        PUNCTUATION_TRANSLATION: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
    }
    for translation, pattern in patterns.items():
        words = Words([text.encode() for text in texts], translation)
        for row, text in enumerate(texts):
            expected = list(re.finditer(pattern, text.replace("Z", "z")))
            word_indices = np.arange(words.offsets[row], words.offsets[row + 1])
            assert [words.phrase(i, i + 1).decode() for i in word_indices] == [
                match[0] for match in expected
            ]
            assert words.code_point_spans(row, word_indices, word_indices + 1) == [
                match.span() for match in expected
            ]


def test_hash_table_lookup_overflow_and_cache_reset():
    keys = mix64(np.arange(1, 2049, dtype=np.uint64))
    table = HashTable.of(keys[:1024], np.arange(1, 1025))
    assert table.get(keys).tolist() == [*range(1, 1025), *[0] * 1024]
    with pytest.raises(OverflowError):
        table.put(keys[-1:], np.array([7]))
    table.remember(keys[-1:], np.array([7]))
    assert table.get(keys).sum() == 7


def test_pack_round_trip_preserves_empty_arrays():
    values, offsets = unpack(
        pack(np.arange(5, dtype=np.uint32), np.array([0, 0, 2, 5, 5])), np.uint32
    )
    assert (values.tolist(), offsets.tolist()) == ([0, 1, 2, 3, 4], [0, 0, 2, 5, 5])


@deterministic_settings
@given(
    st.sampled_from([1, 7, 1000, 2**40]).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(0, n - 1)))
    )
)
def test_golomb_encoding_round_trips(case):
    upper_bound, values = case
    encoded = golomb.encode(np.sort(np.array(values, np.int64)), upper_bound)
    assert golomb.decode(encoded, len(values), upper_bound).tolist() == sorted(values)


def test_golomb_encoded_size_is_close_to_entropy():
    values = np.sort(np.random.default_rng(0).integers(0, 2**30, 2**16))
    assert 8 * len(golomb.encode(values, 2**30)) / len(values) < 14 + 1.6


@pytest.mark.parametrize("count", [0, 1, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 5
    perfect_hash = PerfectHash.build(keys)
    assert sorted(
        PerfectHash(perfect_hash.level_sizes, perfect_hash.bits).slots(keys).tolist()
    ) == list(range(count))
    assert 8 * len(perfect_hash.bits) <= 4 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


SYMBOLS = st.sampled_from([1, 2, 256, 65534])


@deterministic_settings
@given(
    st.lists(SYMBOLS | st.just(0), min_size=1),
    st.lists(st.lists(SYMBOLS, min_size=1, max_size=5), min_size=1),
)
def test_suffix_array_finds_all_occurrences(symbols, patterns):
    actual = zip(
        *(
            array.tolist()
            for array in Patterns(patterns).occurrences(np.array(symbols, np.uint16))
        )
    )
    candidates = [(pos, i) for pos in range(len(symbols)) for i in range(len(patterns))]
    assert sorted(actual) == [
        (pos, i)
        for pos, i in candidates
        if symbols[pos : pos + len(patterns[i])] == patterns[i]
    ]


def test_suffix_array_is_sorted_lexicographically():
    symbols = np.random.default_rng(0).integers(1, 3, 300)
    assert suffix_array(symbols, 300).tolist() == sorted(
        range(300), key=lambda pos: symbols[pos:].tolist()
    )


def reference_maximal_segments(
    scores: list[int], start: int, stop: int
) -> list[list[int]]:
    """Select the highest-scoring segment, breaking ties by shortest length, then recurse on both sides of it."""
    segments = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, stop)
        for b in range(a + 1, stop + 1)
    ]
    score, _, a, b = max(segments, default=(0, 0, 0, 0))
    return (
        [
            *reference_maximal_segments(scores, start, a),
            [a, b, score],
            *reference_maximal_segments(scores, b, stop),
        ]
        if score > 0
        else []
    )


@deterministic_settings
@given(st.lists(st.lists(st.integers(-6, 5), max_size=25), min_size=1, max_size=3))
def test_finds_all_maximal_segments_within_document_boundaries(doc_scores):
    scores = [score for row in doc_scores for score in row]
    offsets = lengths_to_offsets([len(row) for row in doc_scores])
    actual = {
        i: segments.tolist()
        for i, segments in maximal_segments(np.array(scores, np.int64), offsets)
    }
    expected = {
        i: reference_maximal_segments(scores, *bounds)
        for i, bounds in enumerate(pairwise(offsets.tolist()))
    }
    assert actual == {i: segments for i, segments in expected.items() if segments}


@pytest.mark.parametrize("path", ["/a b/c", "file:/a b/c", "file:///a b/c"])
def test_resolves_local_paths_and_file_uris(path):
    assert resolve_arrow_path(path)[1] == "/a b/c"
