"""Toxicity classifier trained on confirmed toxic documents and an unlabelled corpus.

Reports tend to confirm abuse and say nothing about other documents, so none is treated as a negative example. Features
are built from *terms*: words plus their prefixes and suffixes, which also match inflected forms. There is no built-in
word list. Each term has presence, repetition and density features, which distinguish an isolated word in a long text
from a short abusive message.

1. Count the terms of the positive documents across the whole corpus, and select those strongly associated with them.
2. Partition the corpus into shards, train a classifier on each shard and the positives using non-negative
   positive-unlabelled (PU) learning, and average the classifiers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    pmod,
    xxhash64,
)

from lotline.llm.arrays import (
    LOW_32_MASK,
    counts_to_offsets,
    group_into_lists,
    owners,
    ranges,
    sorted_set,
)
from lotline.llm.frames import frugal_steps, texts
from lotline.llm.positive_unlabelled import SparseExamples, fit, sigmoid
from lotline.llm.words import NON_ALPHANUMERIC, WordBatch, lookup_indices, split_batches
from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize

_PREFIX_LENGTHS = (4, 5, 6, 7, 8)
_SUFFIX_LENGTHS = (5, 7)
# The density feature saturates at one occurrence per this many words.
_DENSITY_SCALE_WORDS = 100
_FEATURES_PER_TERM = 3
_MAX_BATCH_BYTES = 5 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Positive sample size and feature selection thresholds. All unlabelled documents are always used.

    About ``max_positives`` positive documents are sampled by text hash. A term is selected if it occurs in more than
    one of them, at least ``min_toxic_share`` of its occurrences are in toxic documents, and its log-likelihood ratio is
    at least ``min_evidence``. Each task trains on about ``shard_documents`` unlabelled documents.
    """

    max_positives: int = 20_000
    min_evidence: float = 8.0
    min_toxic_share: float = 0.3
    shard_documents: int = 25_000
    sparsity: float = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term weights, where ``ab*`` is a prefix and ``*ab`` a suffix. All fields are JSON-serializable.

    ``weights`` apply if a term occurs in the text, and ``repeat_weights`` if it occurs more than once.
    ``density_weights`` scale with its occurrences per word, saturating at one in a hundred.
    """

    weights: dict[str, float]
    bias: float
    repeat_weights: dict[str, float] = field(default_factory=dict)
    density_weights: dict[str, float] = field(default_factory=dict)

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5) columns.

        The score depends only on the text, which is never truncated. Null or empty text gets the lowest score. No rows
        are dropped.
        """
        scored = docs.withColumn("score", self._of_text())
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`score` predicts to be toxic, keeping all columns."""
        return docs.where(self._of_text() < 0.5)

    def _of_text(self) -> Column:
        weight_groups = self.weights, self.repeat_weights, self.density_weights
        terms = sorted(set().union(*weight_groups))
        vocab = pa.array(terms, pa.string())
        weights = np.array(
            [
                *(group.get(term, 0.0) for group in weight_groups for term in terms),
                self.bias,
            ]
        )

        def score(text: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": text})], _MAX_BATCH_BYTES)
            margins = [
                _build_features(*_count_known_terms(batch, vocab), len(vocab)).margins(
                    weights
                )
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate(margins)))

        return arrow_udf(score, "double")("text")


def train(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on positive and unlabelled documents. ``prior`` is the fraction of unlabelled documents that are toxic.

    Positives are deduplicated by text. If there are no positives, unlabelled rows or informative terms, the model
    returns the prior as the score of every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    unlabelled = texts(unlabelled)
    n_unlabelled = unlabelled.count()
    with frugal_steps(unlabelled.sparkSession):
        positive_sample = _sample_positives(texts(positives), config.max_positives)
        vocab = (
            _select_informative_terms(positive_sample, unlabelled, prior, config)
            if n_unlabelled
            else []
        )
        if not len(vocab):
            return ToxicityModel({}, math.log(prior / (1 - prior)))
        positive_examples = _build_examples(
            _vectorize_documents(positive_sample, vocab).toArrow(), len(vocab)
        )

        def fit_shard(shard: pa.Table) -> pa.Table:
            weights = fit(
                positive_examples,
                _build_examples(shard, len(vocab)),
                _FEATURES_PER_TERM * len(vocab),
                prior,
                config.sparsity,
            )
            return pa.table(
                {
                    "cue": np.arange(len(weights)),
                    "weight": weights * len(shard) / n_unlabelled,
                }
            )

        n_shards = math.ceil(n_unlabelled / config.shard_documents)
        examples = _vectorize_documents(
            unlabelled.withColumn("doc_id", xxhash64("doc_id", "text")), vocab
        )
        # Shards are small but compute-heavy, so adaptive execution must not coalesce many of them into one task.
        sharded = examples.withColumn(
            "shard", pmod("doc_id", n_shards).cast("int")
        ).repartitionById(n_shards, "shard")
        fitted = sharded.groupBy("shard").applyInArrow(
            fit_shard, "cue long, weight double"
        )
        *weights, bias = (
            round(weight, 9)
            for _, weight in sorted(fitted.groupBy("cue").sum("weight").collect())
        )
    presence_weights, repeat_weights, density_weights = (
        {term: weight for term, weight in zip(vocab.to_pylist(), group) if weight}
        for group in np.reshape(weights, (_FEATURES_PER_TERM, -1)).tolist()
    )
    return ToxicityModel(presence_weights, bias, repeat_weights, density_weights)


def train_from_labels(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train from ``labels`` (``doc_id``, ``toxic``) that cover a random sample of ``docs``.

    A document with any label of 1 is positive, even if it also has a label of 0. Labels of 0 are only used to estimate
    the prior. Null labels, and labels of documents that are not in ``docs``, are ignored.
    """
    doc_labels = (
        labels.where(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic") == 1).alias("toxic"))
    )
    labelled = LookupTable.of(doc_labels).attach_to(texts(docs), "doc_id")
    prior = labelled.agg(avg(col("toxic").cast("double"))).first()[0] or 0.0
    return train(labelled.where("toxic"), docs, prior, config)


def _extract_terms(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all terms of the given distinct words, and the index of each term's source word."""
    words = pc.utf8_lower(words.cast(pa.string()))
    lengths = pc.utf8_length(words).to_numpy()
    terms, word_ids = [words], [np.arange(len(words))]
    for size in (*_PREFIX_LENGTHS, *(-size for size in _SUFFIX_LENGTHS)):
        word_ids.append(np.flatnonzero(lengths >= abs(size)))
        substring = partial(pc.utf8_slice_codeunits, words.take(word_ids[-1]))
        parts = (substring(0, size), "*") if size > 0 else ("*", substring(size))
        terms.append(pc.binary_join_element_wise(*parts, ""))
    return pa.concat_arrays(terms), np.concatenate(word_ids)


def _count_terms(
    words: WordBatch, codes: np.ndarray, word_ids: np.ndarray, term_ids: np.ndarray
) -> SparseExamples:
    """Count term occurrences per document, where distinct word ``word_ids[i]`` contains term ``term_ids[i]``."""
    terms_per_word = np.bincount(word_ids, minlength=codes.max(initial=0) + 1)
    doc_word_keys, word_freqs = np.unique(
        ((owners(words.bounds) << 32) + codes)[terms_per_word[codes] > 0],
        return_counts=True,
    )
    doc, word = np.divmod(doc_word_keys, 1 << 32)
    word_terms = term_ids[np.argsort(word_ids)][
        ranges(counts_to_offsets(terms_per_word)[word], terms_per_word[word])
    ]
    doc_term_keys, inverse = np.unique(
        (np.repeat(doc, terms_per_word[word]) << 32) + word_terms, return_inverse=True
    )
    return SparseExamples(
        len(words.counts),
        *np.divmod(doc_term_keys, 1 << 32),
        np.bincount(inverse, np.repeat(word_freqs, terms_per_word[word])),
    )


def _build_features(
    term_counts: SparseExamples, n_words: np.ndarray, n_terms: int
) -> SparseExamples:
    """Build the sparse feature matrix in three blocks: term presence, repetition and density."""
    density = np.minimum(
        _DENSITY_SCALE_WORDS * term_counts.values / n_words[term_counts.rows], 1
    )
    values = np.stack([term_counts.values > 0, term_counts.values > 1, density])
    block, entry = values.nonzero()
    return SparseExamples(
        term_counts.count,
        term_counts.rows[entry],
        block * n_terms + term_counts.features[entry],
        values[block, entry],
    )


def _find_candidate_words(words: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return indices of words sharing a prefix or suffix with a vocabulary term. Only these need term extraction."""
    words = pc.utf8_lower(words)
    is_suffix = pc.starts_with(vocab, "*")
    prefix = partial(pc.utf8_slice_codeunits, start=0, stop=min(_PREFIX_LENGTHS))
    suffix = partial(pc.utf8_slice_codeunits, start=-min(_SUFFIX_LENGTHS))
    prefix_matches = (
        lookup_indices(prefix(words), prefix(vocab.filter(pc.invert(is_suffix)))) >= 0
    )
    return np.flatnonzero(
        prefix_matches
        | (lookup_indices(suffix(words), suffix(vocab.filter(is_suffix))) >= 0)
    )


def _count_known_terms(
    batch: pa.RecordBatch, vocab: pa.Array
) -> tuple[SparseExamples, np.ndarray]:
    """Return each document's vocabulary term counts and total word count."""
    words = WordBatch.of(batch["text"], NON_ALPHANUMERIC)
    distinct_words, codes = words.coded()
    candidates = _find_candidate_words(distinct_words, vocab)
    terms, word_ids = _extract_terms(distinct_words.take(candidates))
    term_ids = lookup_indices(terms, vocab)
    return (
        _count_terms(
            words, codes, candidates[word_ids[term_ids >= 0]], term_ids[term_ids >= 0]
        ),
        words.counts,
    )


def _vectorize_documents(docs: DataFrame, vocab: pa.Array) -> DataFrame:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            term_counts, n_words = _count_known_terms(batch, vocab)
            list_columns = {"cues": term_counts.features, "uses": term_counts.values}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": n_words}
                | {
                    name: group_into_lists(
                        values.astype(np.int32), term_counts.rows, len(batch)
                    )
                    for name, values in list_columns.items()
                }
            )

    return docs.mapInArrow(
        vectorize, "doc_id long, n_words long, cues array<int>, uses array<int>"
    )


def _build_examples(vectorized_docs: pa.Table, n_terms: int) -> SparseExamples:
    rows = vectorized_docs.sort_by("doc_id")
    return _build_features(
        SparseExamples.of(rows["cues"], rows["uses"]),
        rows["n_words"].to_numpy(),
        n_terms,
    )


def _sample_positives(positives: DataFrame, limit: int) -> DataFrame:
    deduplicated = materialize(
        positives.select(xxhash64("text").alias("doc_id"), "text").dropDuplicates(
            ["doc_id"]
        )
    )
    return deduplicated.where(pmod("doc_id", lit(max(deduplicated.count(), 1))) < limit)


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts per term (``cue``): document frequency (``documents``), occurrences (``uses``), ``forms``.

    ``forms`` counts each distinct word once per document. The row with a null term holds the totals over all words.
    """
    for batch in split_batches(batches):
        words = WordBatch.of(batch["text"], NON_ALPHANUMERIC)
        distinct_words, codes = words.coded()
        terms, word_ids = _extract_terms(distinct_words)
        terms = terms.dictionary_encode()
        term_ids = terms.indices.to_numpy()
        n_terms = len(terms.dictionary)
        doc_freqs = np.bincount(
            _count_terms(words, codes, word_ids, term_ids).features, minlength=n_terms
        )
        term_freqs = np.bincount(term_ids, np.bincount(codes)[word_ids], n_terms)
        distinct_doc_codes = (
            sorted_set((owners(words.bounds) << 32) + codes) & LOW_32_MASK
        )
        form_counts = np.bincount(
            term_ids, np.bincount(distinct_doc_codes)[word_ids], n_terms
        )
        term_column = pa.concat_arrays([terms.dictionary, pa.nulls(1, pa.string())])
        totals = {
            "documents": np.append(doc_freqs, len(batch)),
            "uses": np.append(term_freqs, float(len(codes))),
        }
        yield pa.record_batch(
            {
                "cue": term_column,
                **totals,
                "forms": np.append(form_counts, float(len(distinct_doc_codes))),
            }
        )


def _count_corpus_terms(docs: DataFrame) -> DataFrame:
    """Return partial corpus counts per term. Words are aggregated first, so terms are extracted once per distinct word.

    Rows with a null term hold the totals over all words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            distinct_words, codes = WordBatch.of(
                batch["text"], NON_ALPHANUMERIC
            ).coded()
            yield pa.record_batch(
                {"text": distinct_words.cast(pa.string()), "uses": np.bincount(codes)}
            )

    def sum_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            (terms, word_ids), word_freqs = (
                _extract_terms(batch["text"]),
                batch["uses"].to_numpy(),
            )
            terms = terms.dictionary_encode()
            term_column = pa.concat_arrays([terms.dictionary, pa.nulls(1, pa.string())])
            totals = np.append(
                np.bincount(terms.indices.to_numpy(), word_freqs[word_ids]),
                word_freqs.sum(),
            )
            yield pa.record_batch({"cue": term_column, "corpus_uses": totals})

    word_counts = (
        docs.mapInArrow(count_words, "text string, uses long")
        .groupBy("text")
        .agg(F.sum("uses").alias("uses"))
    )
    return word_counts.mapInArrow(sum_term_counts, "cue string, corpus_uses double")


def _select_informative_terms(
    positives: DataFrame, unlabelled: DataFrame, prior: float, config: TrainingConfig
) -> pa.Array:
    """Select the terms that are significantly over-represented in the positive documents.

    Different word forms in one document count as separate evidence, so a stem can be detected from few documents.
    Repetitions of the same word do not.
    """
    term_stats = materialize(
        positives.mapInArrow(
            _compute_term_stats, "cue string, documents long, uses double, forms double"
        )
        .unionByName(_count_corpus_terms(unlabelled), allowMissingColumns=True)
        .groupBy("cue")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("documents", "uses", "forms", "corpus_uses")
            )
        )
        .where(col("documents") > 1)
        .withColumn("corpus_uses", greatest("corpus_uses", lit(1.0)))
    )
    totals = term_stats.where(isnull("cue")).first()
    if totals is None or not totals["uses"]:
        return pa.array([], pa.string())
    lift = col("uses") / totals["uses"] / (col("corpus_uses") / totals["corpus_uses"])
    is_overrepresented = (prior * lift >= config.min_toxic_share) & (lift > 1)
    log_likelihood_ratio = col("forms") * (log(lift) - 1 + 1 / lift)
    selected = term_stats.where(
        isnotnull("cue")
        & is_overrepresented
        & (log_likelihood_ratio >= config.min_evidence)
    )
    return selected.select("cue").toArrow()["cue"].combine_chunks().sort()
