"""Toxicity model tests. The toxic words are synthetic variants of the stems "grumbl" and "snarf"."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from lotline.llm.positive_unlabelled import SparseExamples, fit, sigmoid
from lotline.llm.toxicity import ToxicityModel, TrainingConfig, train, train_from_labels
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
    words,
)
from tests.support import records, collect_sorted_tuples


def make_text(seed: int, is_toxic: bool) -> str:
    rng = random.Random(seed)
    toxic_words = [
        rng.choice(["grumbl", "Snarf"]) + rng.choice(["er", "ing", "ish", "ed"])
        for _ in range(2 * is_toxic)
    ]
    return " ".join(words(seed, rng.randrange(20, 80), 300) + toxic_words)


def test_class_prior_recovers_unlabelled_positives():
    # If treated as negatives, the 200 unlabelled examples with feature 0 would outweigh the 20 labelled positives.
    positives = SparseExamples.of(pa.chunked_array([[[0], [0, 1]] * 10]))
    unlabelled = SparseExamples.of(
        pa.chunked_array([[[0], [0, 1]] * 100 + [[], [1]] * 900])
    )
    margins = unlabelled.margins(
        fit(positives, unlabelled, 2, prior=0.1, sparsity=0.03)
    )
    assert margins[:200].min() > 1 and margins[200:].max() < -1


def test_model_trained_without_negatives_detects_unseen_variants_at_any_position(spark):
    corpus_df = documents(
        spark, [make_text(seed, seed % 10 == 0) for seed in range(2000)]
    )
    model = train(
        corpus_df.where("doc_id % 20 = 0"),
        corpus_df,
        0.1,
        TrainingConfig(max_positives=70, shard_documents=800),
    )
    unseen = [make_text(seed, seed % 2 == 0) for seed in range(5000, 5200)]
    unseen += [f"{random_text(1, 30_000)} GRUMBLOUS snarfy", random_text(1, 30_000)]
    assert collect_sorted_tuples(
        model.score(documents(spark, unseen)), "doc_id", "predicted"
    ) == [(n, 1 - n % 2) for n in range(202)]


def test_scores_whole_word_prefix_and_suffix_features(spark):
    model = ToxicityModel(
        {"ém": 9.0, "grum*": 9.0, "snarfli*": 9.0, "*umblish": 9.0}, -4.0
    )
    expected = {
        "ÉM": 1,
        "grum": 1,
        "Grumbler": 1,
        "snarfling": 1,
        "fumblish": 1,
        "émm": 0,
        "snarfle": 0,
        "ramblish": 0,
    }
    assert (
        dict(
            collect_sorted_tuples(
                model.score(documents(spark, expected)), "text", "predicted"
            )
        )
        == expected
    )


def test_repetition_and_density_have_separate_weights(spark):
    model = ToxicityModel({"snarf": 1.0}, -4.0, {"grum*": 3.0}, {"snarf": 6.0})
    margins = {
        "snarf": 3,
        "snarf" + " la" * 299: -1,
        "snarf la la " * 2 + "la " * 294: 1,
        "grumbler grumpy": -1,
    }
    scores = dict(
        collect_sorted_tuples(
            model.score(documents(spark, [*margins, "grumbler"])), "text", "score"
        )
    )
    assert scores == pytest.approx(
        {text: sigmoid(margin) for text, margin in {**margins, "grumbler": -4}.items()}
    )


def test_word_used_incidentally_in_long_clean_texts_flags_only_short_texts(spark):
    def generate_text(seed: int) -> str:
        return f"{random_text(seed, 3000 if seed % 50 == 1 else 30)} {'snarf' * (seed % 5 == 0 or seed % 50 == 1)}"

    corpus_df = documents(spark, map(generate_text, range(1000)))
    model = train(corpus_df.where("doc_id % 10 = 0"), corpus_df, 0.2)
    predicted = collect_sorted_tuples(
        model.score(documents(spark, map(generate_text, range(5000, 5100)))),
        "doc_id",
        "predicted",
    )
    assert predicted == [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100)]


def test_learns_stem_from_variants_in_three_labelled_positives(spark):
    def generate_text(seed: int) -> str:
        return " ".join(
            [
                *words(seed, 40, 300),
                *(f"snarf{suffix}{seed}" for suffix in "abc" if seed % 10 == 0),
            ]
        )

    corpus_df = documents(spark, map(generate_text, range(300)))
    model = train(corpus_df.where("doc_id in (0, 10, 20)"), corpus_df, 0.1)
    assert collect_sorted_tuples(
        model.score(corpus_df).where("predicted = 1"), "doc_id"
    ) == list(zip(range(0, 300, 10)))


def test_learns_all_predictive_words_in_large_vocabulary(spark):
    # All words are synthetic and have eight features each. The neutral words occur in more labelled positives.
    rng = random.Random(1)
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(18_200)
    ]
    toxic_words = vocabulary[:200]
    neutral_text = " ".join(vocabulary[200:])

    def generate_text(seed: int) -> str:
        last_word = toxic_words[seed // 10 % 200] if seed % 10 == 0 else "fine"
        return " ".join([neutral_text * (seed < 90), *words(seed, 4, 50), last_word])

    corpus_df = documents(spark, map(generate_text, range(16_000)))
    model = train(corpus_df.where("doc_id % 10 = 0"), corpus_df, 0.1)
    predicted = collect_sorted_tuples(
        model.score(documents(spark, map(generate_text, range(20_000, 22_000)))).where(
            "predicted = 1"
        ),
        "doc_id",
    )
    assert predicted == list(zip(range(0, 2000, 10)))


def test_edge_case_rows(spark):
    docs_df = edge_case_documents(spark)
    model = ToxicityModel({"la": 9.0}, -4.0)
    rows = records(model.score(docs_df))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 < row["score"] < 1 for row in rows
    )
    assert [row["doc_id"] for row in rows if row["predicted"]] == [8]
    assert collect_sorted_tuples(model.drop_toxic(docs_df), "score") == [("mine",)] * (
        len(EDGE_CASE_ROWS) - 1
    )
    assert records(model.score(docs_df.limit(0))) == []


def test_edge_case_labels_produce_model_that_flags_nothing(spark):
    docs_df = edge_case_documents(spark)
    labels_df = spark.sql(
        "VALUES (1, 1), (1, 0), (2, NULL), (NULL, 1), (99, 1), (4, 0), (7, 0)"
    ).toDF("doc_id", "toxic")
    assert train_from_labels(docs_df, labels_df) == ToxicityModel({}, np.log(1 / 3))
    for model in (
        train_from_labels(docs_df, labels_df.limit(0)),
        train_from_labels(docs_df.limit(0), labels_df),
    ):
        assert model.weights == {} and model.bias < -10
