import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lotline.llm.arrays import portions
from lotline.llm.components import connected_components
from lotline.llm.frames import merge_intervals
from lotline.llm.words import NON_ALPHANUMERIC, WHITESPACE, WordBatch
from tests.llm.corpora import ngrams, split_at_punctuation, split_at_spaces
from tests.support import collect_sorted_tuples

TEXT_FRAGMENTS = st.sampled_from(
    [*"aAb1é😀\x00-. \n\x0b ", "longer_than_eight", "x" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=20).map("".join),
    min_size=1,
    max_size=6,
)


@settings(deadline=None, max_examples=60)
@given(TEXTS)
def test_words_match_reference_split(texts):
    for separators, split in (
        (WHITESPACE, split_at_spaces),
        (NON_ALPHANUMERIC, split_at_punctuation),
    ):
        batch = WordBatch.of(pa.array(["sliced off", *texts])[1:], separators)
        assert [word.encode() for word in batch.strings().to_pylist()] == [
            w for text in texts for w in split(text)
        ]
        assert batch.counts.tolist() == [len(split(text)) for text in texts]


@settings(deadline=None, max_examples=60)
@given(TEXTS, st.integers(1, 6))
def test_shingle_hashes_match_iff_words_match(texts, width):
    hashes, bounds = WordBatch.of(pa.array(texts, pa.string()), WHITESPACE).shingles(
        width
    )
    expected = [ngrams(split_at_spaces(text), width) for text in texts]
    assert np.diff(bounds).tolist() == list(map(len, expected))
    shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(hashes.tolist(), shingles)))
        == len(set(hashes.tolist()))
        == len(set(shingles))
    )


def test_portions_respect_size_limit_and_cover_all_items():
    slices = list(portions(np.array([3, 0, 3, 20, 1, 5, 1]), 6))
    assert slices == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


def test_merges_adjacent_intervals_and_respects_min_overlap_depth(spark):
    intervals_df = spark.sql(
        "VALUES (1, 0, 4), (1, 4, 6), (1, 3, 5), (1, 8, 9), (2, 0, 2), (2, 2, 3)"
    )
    intervals_df = intervals_df.toDF("group", "start", "end")
    assert collect_sorted_tuples(merge_intervals(intervals_df, ["group"])) == [
        (1, 0, 6),
        (1, 8, 9),
        (2, 0, 3),
    ]
    assert collect_sorted_tuples(merge_intervals(intervals_df, ["group"], 2)) == [
        (1, 3, 5)
    ]


def test_connected_components_of_shuffled_chain_and_star_with_high_id_centre(spark):
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 130)),
        (500, 500),
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.table(list(zip(*edges)), ["left", "right"]))
    )
    assert dict(collect_sorted_tuples(components_df)) == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 130), 999], 100),
    }
