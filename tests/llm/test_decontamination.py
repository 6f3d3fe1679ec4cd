import random
from collections import defaultdict

import pyarrow as pa

from lotline.llm import decontamination, postings
from lotline.llm.decontamination import (
    PhraseSearchConfig,
    check_contamination,
    drop_contaminated,
    find_matches,
    write_index,
)
from tests.llm.corpora import (
    EDGE_CASE_IDS,
    documents,
    edge_case_documents,
    random_text,
    ngrams,
    split_at_punctuation,
    words,
)
from tests.support import records, collect_sorted_tuples


def benchmark(spark, items):
    ids, texts = zip(*items)
    return spark.createDataFrame(
        pa.table(
            {"item_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def contains_subsequence(tokens, subsequence):
    remaining = iter(tokens)
    return all(token in remaining for token in subsequence)


def test_phrase_and_proximity_matches_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", 300)
    monkeypatch.setattr(postings, "_SEGMENT_BYTES", 600)
    monkeypatch.setattr(postings, "_CANDIDATES_AT_ONCE", 100)
    rng = random.Random(2)
    texts = [" ".join(words(seed, rng.randrange(40), 5)) for seed in range(50)]
    items = [(seed, " ".join(words(seed, seed % 9, 5))) for seed in range(99, 111)]
    expected_positions = defaultdict(set)
    proximity_pairs = set()
    for doc_id, tokens in enumerate(map(split_at_punctuation, texts)):
        for item_id, text in items:
            for ngram in ngrams(split_at_punctuation(text), 4):
                for start in range(len(tokens)):
                    if tuple(tokens[start : start + len(ngram)]) == ngram:
                        expected_positions[doc_id, item_id].update(
                            range(start, start + len(ngram))
                        )
                    if contains_subsequence(
                        tokens[start : start + len(ngram) + 1], ngram
                    ):
                        proximity_pairs.add((doc_id, item_id))

    index = write_index(documents(spark, texts), str(tmp_path / "index"))
    matches = records(
        find_matches(index, benchmark(spark, items), PhraseSearchConfig(4, 1))
    )
    actual_positions = defaultdict(set)
    for match in matches:
        if match["exact"]:
            actual_positions[match["doc_id"], match["item_id"]].update(
                range(match["start"], match["end"])
            )
    assert actual_positions == expected_positions
    assert (
        {(match["doc_id"], match["item_id"]) for match in matches}
        == proximity_pairs
        > set(expected_positions)
    )


def test_exact_match_ignores_case_and_punctuation_and_inserted_word_gives_near_match(
    spark,
):
    quote = words(1, 12)
    texts = [
        f"Intro: {', '.join(quote).upper()}!",
        " ".join([*quote[:6], "um", *quote[6:]]),
        " ".join(quote[:9]),
    ]
    items = benchmark(
        spark,
        [
            (10, " ".join(quote)),
            (9, " ".join(quote[1:])),
            (9, " ".join(quote[1:])),
            (8, None),
        ],
    )
    actual = collect_sorted_tuples(
        check_contamination(
            documents(spark, [*texts, " ".join(quote[9:])], 1), items
        ).drop("items_sha256")
    )
    assert actual == [
        (0, 13, 12, 2, True, 0),
        (1, 13, 0, 0, False, 2),
        (2, 9, 0, 0, False, 0),
        (3, 3, 0, 0, False, 0),
    ]


def test_handles_edge_case_rows(spark):
    docs = edge_case_documents(spark)
    items = benchmark(spark, [(None, random_text(5, 20)), (1, "la"), (2, "...")])
    decontaminated_df = drop_contaminated(docs, items)
    assert decontaminated_df.columns == docs.columns
    assert collect_sorted_tuples(decontaminated_df, "doc_id") == [
        (doc_id,) for doc_id in EDGE_CASE_IDS if doc_id not in (5, 8)
    ]
    assert records(check_contamination(docs.limit(0), items)) == []
    for items_without_tokens in (items.limit(0), items.where("item_id = 2")):
        assert collect_sorted_tuples(
            check_contamination(documents(spark, [None, "a"]), items_without_tokens),
            "n_hit",
        ) == [(0,), (0,)]
