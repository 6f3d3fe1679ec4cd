import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lotline.llm import minhash, near_duplicates
from lotline.llm.minhash import SimilarityConfig
from lotline.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    documents,
    apply_random_edits,
    edge_case_documents,
    ngrams,
    split_at_spaces,
    words,
)
from tests.support import records, collect_sorted_tuples


def brute_force_groups(texts: dict[int, str], shingle_size: int) -> list[tuple]:
    shingle_sets = {
        doc_id: set(ngrams(split_at_spaces(text), shingle_size))
        for doc_id, text in sorted(texts.items())
    }
    component, inverted_index = {}, defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        overlap_counts = Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        )
        linked_components = {
            component[other_id]
            for other_id, n in overlap_counts.items()
            if 100 * n >= 80 * (len(shingles) + len(shingle_sets[other_id]) - n)
        }
        component[doc_id] = min(linked_components, default=doc_id)
        if len(linked_components) > 1:
            component = {
                member: min(linked_components) if label in linked_components else label
                for member, label in component.items()
            }
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            component[doc_id],
            component[doc_id] == doc_id,
        )
        for doc_id in shingle_sets
    ]


def test_groups_equal_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SEATS", 24)
    base = words(1, 150)
    unique_words = [f"u{i}" for i in range(400)]
    edit_chain = [words(2, 200)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    # Each outlier and its edited copy are similar enough to share LSH buckets with the base cluster, but match only each other.
    outliers = [apply_random_edits(base, 500 + seed, 5) for seed in range(15)]
    texts = [
        *(apply_random_edits(base, seed, seed % 6) for seed in range(90)),
        *outliers,
        *(
            apply_random_edits(text, 900 + seed, 3)
            for seed, text in enumerate(outliers)
        ),
        *edit_chain[::-1],
        *(
            unique_words[:104],
            unique_words[:84],
            unique_words[200:304],
            unique_words[200:283],
        ),
        *(["One", "two"], ["one", "TWO"], ["one"], [], []),
    ]
    texts = {doc_id: " ".join(text) for doc_id, text in enumerate(texts)}
    expected = brute_force_groups(texts, 5)
    assert (
        collect_sorted_tuples(near_duplicate_groups(documents(spark, texts.values())))
        == expected
    )
    assert [row[3] for row in expected[-9:]] == [
        True,
        False,
        True,
        True,
        True,
        False,
        True,
        True,
        True,
    ]


def test_hot_buckets_avoid_all_pairs_comparison_without_missing_matches(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_SEATS", 8)
    original_tiles = near_duplicates._tiles
    tile_row_counts = []

    def tiles_spy(groups):
        tile_row_counts.append(original_tiles(groups).count())
        return original_tiles(groups)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    # With 100 shared shingles, two texts match if they have at most 25 unique words combined. The longest texts come
    # first and become the bucket representatives, so every match must be found among the remaining members.
    passage = words(1, 104)
    unique_word_counts = [26] * 60 + [13, 16, 20, 21, 25] * 30 + [12, 5]
    texts = [
        passage + [f"d{doc_id}w{i}" for i in range(count)]
        for doc_id, count in enumerate(unique_word_counts)
    ]
    texts = {
        doc_id: " ".join(text)
        for doc_id, text in enumerate([*texts, [*texts[50], "twin"]])
    }
    expected = brute_force_groups(texts, 5)
    assert (
        collect_sorted_tuples(near_duplicate_groups(documents(spark, texts.values())))
        == expected
    )
    assert sum(is_canonical for *_, is_canonical in expected) == 60 + 2 * 30 + 1
    assert tile_row_counts[-1] < 2 * SimilarityConfig().bands * len(texts)


def test_signature_match_rate_is_consistent_with_independent_hashes():
    config, texts = SimilarityConfig(), []
    for pair_id in range(300):
        unique_words = [f"p{pair_id}w{i}" for i in range(104)]
        texts += [" ".join(unique_words[:94]), " ".join(unique_words[10:])]
    batch = pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    signatures = b"".join(
        next(minhash.compute_sketches([batch], config))["signature"].to_pylist()
    )
    left, right = (
        np.frombuffer(signatures, np.uint16)
        .reshape(-1, 2, config.hashes)
        .swapaxes(0, 1)
    )
    match_rates = (left == right).mean(axis=1)
    assert abs(match_rates.mean() - 0.8) < 0.01 and match_rates.std() < 1.2 * math.sqrt(
        0.8 * 0.2 / config.hashes
    )


def test_pruning_cutoff_is_where_posterior_falls_below_miss_probability():
    config = SimilarityConfig(miss_probability=1e-3)
    grid = np.linspace(0, 1, 200_001)
    checkpoint_miss_probability = config.miss_probability / 2 / len(config.checkpoints)

    def compute_match_posterior(num_matches, num_hashes):
        density = grid**num_matches * (1 - grid) ** (num_hashes - num_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for batch, min_matches in config.checkpoints:
        assert (
            compute_match_posterior(min_matches - 1, batch.stop)
            < checkpoint_miss_probability
            <= compute_match_posterior(min_matches, batch.stop)
        )


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in EDGE_CASE_IDS if doc_id != 4
    ]
    assert records(near_duplicate_groups(docs.limit(0))) == []
    assert collect_sorted_tuples(
        near_duplicate_groups(documents(spark, [None, ""]))
    ) == [(0, 0, 0, True), (1, 0, 1, True)]
