from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrameWriter

from lotline.llm import compact_windows, open_stretches
from lotline.llm.compact_windows import (
    UNRESOLVED_START_SCHEMA,
    PassageSearchConfig,
    build_cartesian_nodes,
)
from lotline.llm.frames import join_groups
from lotline.llm.passages import (
    _find_shared_records,
    remove_repeated_passages,
    repeated_passages,
)
from lotline.llm.tile_sources import SourceIndex
from lotline.llm.words import run_hashes
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    documents,
    apply_random_edits,
    edge_case_documents,
    ngrams,
    split_at_spaces,
    words,
)
from tests.support import group_by_key, records, collect_sorted_tuples


def find_exact_duplicate_words(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return each document's word positions covered by a 50-gram that also occurs in an earlier document."""
    seen, duplicates = set(), defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        doc_ngrams = [
            ngram for ngram in ngrams(split_at_spaces(text), 50) if len(ngram) == 50
        ]
        for start, ngram in enumerate(doc_ngrams):
            if ngram in seen:
                duplicates[doc_id].update(range(start, start + 50))
        seen.update(doc_ngrams)
    return duplicates


def find_near_duplicate_words(texts: dict[int, str]) -> dict[int, set[int]]:
    """Return each document's word positions covered by shingles shared with an earlier near-duplicate passage.

    The two passages must have matching first and last shingles.
    """
    shingles = {
        doc_id: ngrams(split_at_spaces(text), 5) for doc_id, text in texts.items()
    }
    duplicates = defaultdict(set)
    for (_, source), (doc_id, target) in combinations(sorted(shingles.items()), 2):
        matches = [
            (i, j)
            for i, shingle in enumerate(target)
            for j, other in enumerate(source)
            if shingle == other
        ]
        for (first, source_first), (last, source_last) in combinations(matches, 2):
            if min(last - first, source_last - source_first) >= 45:
                target_set, source_set = set(target[first : last + 1]), set(
                    source[source_first : source_last + 1]
                )
                if len(target_set & source_set) / len(target_set | source_set) >= 0.8:
                    shared = (
                        pos
                        for pos in range(first, last + 1)
                        if target[pos] in source_set
                    )
                    duplicates[doc_id].update(*(range(pos, pos + 5) for pos in shared))
    return duplicates


def pad_with_unique_words(passages: list[list[str]]) -> dict[int, str]:
    """Pad each passage on both sides with 10 words that occur in no other document."""
    padding = [
        [f"own{doc_id}.{pos}" for pos in range(20)] for doc_id in range(len(passages))
    ]
    return {
        doc_id: " ".join(padding[doc_id][:10] + passage + padding[doc_id][10:])
        for doc_id, passage in enumerate(passages)
    }


def assert_complete_and_verified(
    texts: dict[int, str], passages: list[dict]
) -> dict[int, set[int]]:
    covered = defaultdict(set)
    for passage in passages:
        target = split_at_spaces(texts[passage["doc_id"]])[
            passage["start"] : passage["end"]
        ]
        source = split_at_spaces(texts[passage["source_id"]])[
            passage["source_start"] : passage["source_end"]
        ]
        target_set = set(ngrams(target, 5))
        source_set = set(ngrams(source, 5))
        assert (
            passage["source_id"] < passage["doc_id"]
            and min(len(target), len(source)) >= 50
        )
        assert (
            passage["similarity"]
            == len(target_set & source_set) / len(target_set | source_set)
            >= 0.8
        )
        covered[passage["doc_id"]].update(range(passage["start"], passage["end"]))
    assert all(
        positions <= covered[doc_id]
        for doc_id, positions in find_exact_duplicate_words(texts).items()
    )
    return covered


def test_compact_windows_assign_each_long_subsequence_its_min_hash_once():
    priorities = np.random.default_rng(3).integers(1, 12, 70).astype(np.uint64)
    bounds, actual = np.array([0, 3, 3, 40, 70]), []
    for _, left, centre, right in build_cartesian_nodes(priorities, bounds, 6).T:
        spans = (
            (start, end)
            for start in range(left, centre + 1)
            for end in range(centre + 1, right + 1)
        )
        actual += [
            (start, end, priorities[centre]) for start, end in spans if end - start >= 6
        ]
    assert sorted(actual) == [
        (start, end, priorities[start:end].min())
        for low, high in zip(bounds, bounds[1:])
        for start in range(low, high)
        for end in range(start + 6, high + 1)
    ]


def test_finds_exact_near_frequent_and_masked_duplicates_without_false_positives(spark):
    frequent = words(1, 60)
    near = words(2, 240)
    masked = words(3, 50)
    short = words(4, 49)
    edited = [
        *near[:45],
        "changed",
        *near[46:120],
        "inserted",
        *near[120:190],
        *near[191:],
    ]
    # Fragments in earlier documents cover the masked passage, so all its windows point to non-duplicate documents.
    passages = [
        masked[:30],
        masked[20:],
        masked,
        masked,
        near,
        edited,
        short,
        short,
        *[frequent] * 40,
        *[[]] * 40,
    ]
    texts = {
        doc_id: " ".join(
            [*words(100 + doc_id, doc_id), *passage, *words(200 + doc_id, 30)]
        )
        for doc_id, passage in enumerate(passages)
    }
    covered = assert_complete_and_verified(
        texts, records(repeated_passages(documents(spark, texts.values())))
    )
    assert set(covered) == {3, 5, *range(9, 48)}
    assert covered[5] == set(range(5, 5 + len(edited)))
    assert covered[20] == set(range(20, 80))


def test_hot_keys_are_joined_in_batches_and_resolve_to_first_occurrence(
    spark, monkeypatch
):
    join_row_counts = []

    def spy_join_groups(*args):
        join_row_counts.append((joined_df := join_groups(*args)).count())
        return joined_df

    monkeypatch.setattr("lotline.llm.passages.join_groups", spy_join_groups)
    # Key 1 is hot in every task, key -2 only after its first occurrence, and key 3 within a single document.
    key_expr = """case when id % 2 = 0 then 1 when id = 41 or id > 9000 then -2 when id between 101 and 139 then 3
        else 10 + id div 7 end"""
    starts_df = spark.range(0, 12_000, numPartitions=4).selectExpr(
        f"{key_expr} as print",
        "id div 50 - 100 as doc_id",
        "int(49 - id % 50) as start",
    )
    expected = []
    for group in group_by_key(records(starts_df), "print").values():
        occurrences = [(row["doc_id"], row["start"]) for row in group]
        source_id, source_start = min(occurrences)
        if source_id < max(occurrences)[0]:
            expected += [
                (doc_id, start, source_id, source_start - start)
                for doc_id, start in occurrences
            ]
    shared_df = _find_shared_records(
        starts_df,
        lambda batches: batches,
        UNRESOLVED_START_SCHEMA,
        "print",
        "start",
        parts=500,
    )
    assert collect_sorted_tuples(
        shared_df, "doc_id", "start", "source_id", "shift"
    ) == sorted(expected)
    assert 0 < sum(join_row_counts) < 100


def test_fingerprints_only_tokens_of_unresolved_starts(monkeypatch):
    config = PassageSearchConfig()
    hashed_token_counts = []

    def spy_run_hashes(tokens, width):
        hashed_token_counts.append(len(tokens))
        return run_hashes(tokens, width)

    monkeypatch.setattr(compact_windows, "run_hashes", spy_run_hashes)
    candidate_fields = dict.fromkeys(
        ("start", "end", "source_id", "shift", "excerpt_start"), pa.int64()
    )
    shared = [[(0, 3), (20, 21), (900, 902)], [], [(1949, 1951)]]
    batch = pa.record_batch(
        {
            "doc_id": [0, 1, 2],
            "text": [" ".join(words(seed, 2000)) for seed in range(3)],
            "shared": pa.array(
                shared, pa.list_(pa.struct(dict.fromkeys(("start", "end"), pa.int64())))
            ),
            "candidates": pa.nulls(
                3, pa.list_(pa.struct(candidate_fields | {"excerpt": pa.binary()}))
            ),
        }
    )
    rows = pa.Table.from_batches(
        compact_windows.verify([batch, batch[1:2]], config)
    ).to_pylist()
    tokens, bounds = config.tokens(batch)
    assert [row["open_starts"] for row in rows] == [
        [0, 1, 2, 20, 900, 901],
        [],
        [1949, 1950],
        [],
    ]
    for row in rows:
        all_fingerprints = run_hashes(
            tokens[bounds[row["doc_id"]] :], config.width
        ).view(np.int64)
        assert row["fingerprints"] == all_fingerprints[row["open_starts"]].tolist()
    assert sum(hashed_token_counts) == 66 + 47 + 47


def test_near_duplicates_masked_by_earlier_fragments_match_brute_force(spark):
    masked = words(3, 50)
    passages = [
        masked[:30],
        masked[20:],
        masked,
        [*masked[:25], "changed", *masked[26:]],
    ]
    for seed in range(10, 16):
        source = words(seed, 90)
        passages += [source[:40], source[25:65], source[50:], source]
        passages += [
            apply_random_edits(source, 10 * seed + n_edits, n_edits)
            for n_edits in (4, 3, 2)
        ]
    texts = pad_with_unique_words(passages)
    covered = assert_complete_and_verified(
        texts, records(repeated_passages(documents(spark, texts.values())))
    )
    expected = find_near_duplicate_words(texts)
    assert [
        doc_id
        for doc_id, positions in expected.items()
        if not positions <= covered[doc_id]
    ] == []
    assert set(covered) == set(expected) and covered[3] == set(range(10, 60))


def test_finds_all_short_duplicates_with_single_word_edit(spark):
    edits = {
        "replaced": (50, ["new"], 26),
        "inserted": (50, ["new"], 25),
        "deleted": (51, [], 26),
    }
    passages, edit_types = [], {}
    for seed, (edit_type, (length, added, suffix_start)) in enumerate(
        [*edits.items()] * 300
    ):
        source = words(seed, length)
        passages += [source, [*source[:25], *added, *source[suffix_start:]]]
        edit_types[len(passages) - 1] = edit_type
    texts = pad_with_unique_words(passages)
    covered = assert_complete_and_verified(
        texts, records(repeated_passages(documents(spark, texts.values())))
    )
    missed = Counter(
        edit_type
        for doc_id, edit_type in edit_types.items()
        if covered[doc_id] != set(range(10, 10 + len(passages[doc_id])))
    )
    assert not missed


def test_repetitive_texts_match_brute_force(spark):
    lines = [" ".join(words(seed, 13)) for seed in range(3)]
    rng = np.random.default_rng(5)
    texts = dict(
        enumerate(
            [
                "la " * 70,
                "la " * 200,
                *("\n".join(rng.choice(lines, 9)) for _ in range(25)),
            ]
        )
    )
    assert_complete_and_verified(
        texts, records(repeated_passages(documents(spark, texts.values())))
    )


def test_copies_near_similarity_threshold_are_not_materialized_as_pairs_or_tokens(
    spark, monkeypatch
):
    base = words(1, 120)
    written_row_counts = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        original_write(writer, path)
        written_row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    below_threshold = [
        [f"edit{doc_id}" if pos % 25 == 12 else word for pos, word in enumerate(base)]
        for doc_id in range(200)
    ]
    assert (
        records(repeated_passages(documents(spark, map(" ".join, below_threshold))))
        == []
    )
    # With edits 30 words apart, the 59 words around an edit are just above the similarity threshold.
    copies = [
        [f"edit{doc_id}" if pos % 30 == 15 else word for pos, word in enumerate(base)]
        for doc_id in range(200)
    ]
    texts = dict(enumerate(map(" ".join, copies)))
    covered = assert_complete_and_verified(
        texts, records(repeated_passages(documents(spark, texts.values())))
    )
    assert covered == dict.fromkeys(range(1, 200), set(range(16, 105)))
    assert max(written_row_counts) < 25 * len(copies)


def test_finds_source_across_tiles_when_all_its_tokens_occur_earlier(
    spark, monkeypatch
):
    monkeypatch.setattr("lotline.llm.passages._TILE_BYTES", 1500)
    base = words(2, 70)
    variants = [
        [word + "x" * (pos in changed) for pos, word in enumerate(base)]
        for changed in ([8], [20], [35])
    ]
    source = [word + "x" * (pos in (8, 20, 35)) for pos, word in enumerate(base)]
    copies = [
        [*source[:pos], f"edit{pos}", *source[pos + 1 :]] for pos in range(40, 52)
    ]
    texts = pad_with_unique_words(
        [
            *variants,
            *(apply_random_edits(base, seed, 4) for seed in range(10)),
            source,
            source,
            *copies,
        ]
    )
    texts = {(index - 12) << 40: text for index, text in texts.items()}
    passages = records(
        repeated_passages(
            documents(spark, [(doc_id, text, "web") for doc_id, text in texts.items()])
        )
    )
    covered = assert_complete_and_verified(texts, passages)
    expected = find_near_duplicate_words(texts)
    assert set(covered) == set(expected) and all(
        positions <= covered[doc_id] for doc_id, positions in expected.items()
    )


def test_texts_shared_by_many_tiles_are_shuffled_in_multiple_stages(
    spark, monkeypatch, tmp_path
):
    original_verify = open_stretches.verify

    def spy_verify(spans, sources, config):
        with open(tmp_path / str(TaskContext.get().stageId()), "a") as size_log:
            print(sum(map(len, sources["text"].to_pylist())), file=size_log)
        return original_verify(spans, sources, config)

    monkeypatch.setattr(open_stretches, "verify", spy_verify)
    monkeypatch.setattr("lotline.llm.passages._TILE_BYTES", 1500)
    monkeypatch.setattr("lotline.llm.passages._PART_BYTES", 80_000)
    base = words(1, 120)
    variants = [
        [f"edit{doc_id}" if pos % 30 == 15 else word for pos, word in enumerate(base)]
        for doc_id in range(20)
    ]
    masked = words(3, 50)
    texts = pad_with_unique_words(
        [
            *variants,
            masked[:30],
            masked[20:],
            masked,
            [*masked[:25], "changed", *masked[26:]],
        ]
    )
    covered = assert_complete_and_verified(
        texts, records(repeated_passages(documents(spark, texts.values())))
    )
    expected = find_near_duplicate_words(texts)
    assert set(covered) == set(expected) and all(
        positions <= covered[doc_id] for doc_id, positions in expected.items()
    )
    stage_sizes = [
        sum(map(int, size_log.read_text().split())) for size_log in tmp_path.iterdir()
    ]
    assert max(stage_sizes) < 6 * sum(map(len, texts.values())) < sum(stage_sizes)


def test_source_pruning_keeps_all_matches_and_drops_most_non_matches():
    config = PassageSearchConfig()
    rng = np.random.default_rng(7)
    false_positives = []
    for base in (
        words(1, 110),
        words(2, 40) + words(3, 25) + words(2, 40),
        words(4, 30) * 3,
        words(5, 110, 3),
    ):
        texts = []
        for _ in range(14):
            edited = list(base)
            for pos in rng.integers(0, len(base), 3):
                edited[pos : pos + rng.integers(2)] = words(
                    int(rng.integers(1000)), rng.integers(3)
                )
            texts.append(" ".join(edited))
        table = pa.table({"source_id": range(len(texts)), "text": texts})
        source_index = SourceIndex(
            table, config.tokens(table.to_batches()[0])[0], config
        )
        for doc_id in range(9, len(texts)):
            tokens = source_index.tokens(doc_id)
            candidates = set(
                source_index.hopeful(
                    np.arange(doc_id), tokens, np.ones(len(tokens), bool)
                )
            )
            matches = {
                source
                for source in range(doc_id)
                if find_near_duplicate_words({0: texts[source], 1: texts[doc_id]})
            }
            assert matches <= candidates
            false_positives += [
                source in candidates for source in set(range(doc_id)) - matches
            ]
    assert len(false_positives) > 20 and np.mean(false_positives) < 0.5


def test_removes_later_duplicates_and_preserves_remaining_text(spark):
    passage = " ".join(words(1, 55))
    texts = [
        f"First: {passage}",
        f" Déjà\tvu {passage.upper()}\n\n end ",
        passage + "\n",
        " other",
    ]
    rows = sorted(
        records(remove_repeated_passages(documents(spark, texts, 1))),
        key=lambda row: row["doc_id"],
    )
    assert [row["text"] for row in rows] == [texts[0], " Déjà\tvu end ", "", " other"]
    counts = [
        (
            row["n_words"],
            row["n_repeated_words"],
            row["n_removed_words"],
            row["has_repeat"],
        )
        for row in rows
    ]
    assert counts == [
        (56, 55, 0, True),
        (58, 55, 55, True),
        (55, 55, 55, True),
        (1, 0, 0, False),
    ]


def test_edge_case_rows(spark):
    rows = records(remove_repeated_passages(edge_case_documents(spark)))
    assert sorted(row["doc_id"] for row in rows) == EDGE_CASE_IDS
    assert {
        row["doc_id"]: row["n_removed_words"] for row in rows if row["has_repeat"]
    } == {-(2**63): 0, 4: 80}
    assert records(remove_repeated_passages(edge_case_documents(spark).limit(0))) == []
