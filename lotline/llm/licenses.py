"""License detection using an exact set-similarity join between text blocks and notice templates.

A token is a word bigram, and a block matches a template when it contains enough of the template's tokens. Tokens are
ordered by ascending block frequency across the corpus. The length, prefix and positional filters of PPJoin (Xiao, Wang,
Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection") then prune only pairs that cannot match, and the
overlap of the remaining pairs is computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    forall,
    inline,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lotline.llm.arrays import (
    to_list_array,
    group_into_lists,
    parent_indices,
    sorted_set,
)
from lotline.llm.frames import staged, texts
from lotline.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from lotline.llm.words import NON_ALPHANUMERIC, WordBatch, lookup_indices, split_batches
from lotline.sources.scratch import materialize

MAX_TEMPLATE_WORDS = 500_000
_SCAN_SCHEMA = (
    "doc_id long, n_words long, places array<struct<word long, label string>>, "
    "blocks array<struct<block_start long, tokens array<long>>>"
)


@dataclass(frozen=True)
class LicenseScanConfig:
    """Scan settings: templates, exact ``phrases`` with labels, and the fraction of a template a block must contain."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    phrases: Mapping[str, str] = field(default_factory=PHRASES.copy)
    containment: float = 0.8

    def __post_init__(self) -> None:
        lengths = [len(words) for words in self.template_words]
        if (
            min(lengths, default=0) < 2
            or not all(map(len, self.phrase_words))
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Give templates of two words or more, phrases with words, and a containment up to 1."
            )
        if sum(lengths) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"Templates go to every task, so one scan takes at most {MAX_TEMPLATE_WORDS} words."
            )

    @cached_property
    def _coded(self) -> tuple[pa.Array, list[np.ndarray]]:
        search_texts = pa.array(
            [*(template.text for template in self.templates), *self.phrases],
            pa.string(),
        )
        words = WordBatch.of(search_texts, NON_ALPHANUMERIC)
        vocabulary, codes = words.coded()
        return vocabulary, np.split(codes, words.bounds[1:-1])

    @property
    def vocabulary(self) -> pa.Array:
        return self._coded[0]

    @property
    def template_words(self) -> list[np.ndarray]:
        return self._coded[1][: len(self.templates)]

    @property
    def phrase_words(self) -> list[np.ndarray]:
        return self._coded[1][len(self.templates) :]

    @property
    def stride(self) -> int:
        """The block stride in words. Blocks span two strides, so even an edited notice fits entirely within one."""
        return math.ceil(max(map(len, self.template_words)) / self.containment)

    def pairs(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return first * len(self.vocabulary) + second

    @cached_property
    def template_tokens(self) -> list[np.ndarray]:
        return [
            sorted_set(self.pairs(words[:-1], words[1:]))
            for words in self.template_words
        ]

    @cached_property
    def tokens(self) -> np.ndarray:
        return sorted_set(np.concatenate(self.template_tokens))


@staged
def matching_blocks(
    docs: DataFrame, scan: LicenseScanConfig | None = None
) -> DataFrame:
    """Return all matches: ``doc_id``, ``block_start`` (word offset), ``template`` (index), ``label``, ``containment``."""
    scan = scan or LicenseScanConfig()
    return _join_templates(_scan_documents(docs, scan), scan).drop("row", "family")


@staged
def scan_licenses(docs: DataFrame, scan: LicenseScanConfig | None = None) -> DataFrame:
    """Detect the licenses mentioned in each document, returning one row per input row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lower-cased. ``n_base`` counts exact phrase
    matches, ``first_word`` and ``last_word`` are the start offsets of the first and last, and ``base_labels`` lists
    their labels. ``labels`` adds the best-matching templates in each family, including ties. ``score`` is 1 if a phrase
    matches, otherwise the highest containment of any match, or 0 if there is none. Null or empty text has no words or
    labels. Rows with null IDs and duplicate rows are scanned normally.
    """
    scan = scan or LicenseScanConfig()
    scanned_df = _scan_documents(docs, scan)
    scores_df = (
        _join_templates(scanned_df, scan)
        .groupBy("row", "family", "label")
        .agg(F.max("containment").alias("share"))
    )
    matches_df = scores_df.groupBy("row").agg(
        collect_list(struct("family", "label", "share")).alias("matches")
    )

    def is_best_in_family(match: Column) -> Column:
        return forall(
            "matches",
            lambda other: (other.family != match.family) | (other.share <= match.share),
        )

    def format_labels(*labels: Column) -> Column:
        return array_join(
            sort_array(array_distinct(flatten(array_compact(array(*labels))))), ","
        )

    return scanned_df.join(matches_df, "row", "left").select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.word").alias("first_word"),
        array_max("places.word").alias("last_word"),
        format_labels(col("places.label")).alias("base_labels"),
        format_labels(
            col("places.label"), F.filter("matches", is_best_in_family)["label"]
        ).alias("labels"),
        when(size("places") > 0, 1.0)
        .otherwise(zeroifnull(array_max("matches.share")))
        .alias("score"),
    )


def _scan_documents(docs: DataFrame, scan: LicenseScanConfig) -> DataFrame:
    """Extract phrase matches and blocks in one pass. Tokens absent from all templates cannot match and are dropped."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = WordBatch.of(batch["text"], NON_ALPHANUMERIC)
            codes = lookup_indices(words.strings(), scan.vocabulary)
            columns = {
                "places": _find_phrase_positions(codes, words.bounds, scan),
                "blocks": _blocks(codes, words.bounds, scan),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_words": words.counts, **columns}
            )

    return materialize(
        texts(docs)
        .mapInArrow(scan_partition, _SCAN_SCHEMA)
        .withColumn("row", monotonically_increasing_id())
    )


def _find_phrase_positions(
    codes: np.ndarray, offsets: np.ndarray, scan: LicenseScanConfig
) -> pa.Array:
    matches = [np.empty((2, 0), np.int64)]
    for phrase_id, phrase in enumerate(scan.phrase_words):
        starts = np.flatnonzero(codes == phrase[0])
        starts = starts[
            starts + len(phrase) <= offsets[parent_indices(offsets, starts) + 1]
        ]
        for word_idx, word in enumerate(phrase):
            starts = starts[codes[starts + word_idx] == word]
        matches.append([starts, np.full(len(starts), phrase_id)])
    matches = np.concatenate(matches, axis=1)
    starts, phrase_ids = matches[:, np.argsort(matches[0])]
    doc_idx = parent_indices(offsets, starts)
    labels = pa.array(list(scan.phrases.values()), pa.string()).take(phrase_ids)
    positions = pa.StructArray.from_arrays(
        [starts - offsets[doc_idx], labels], ["word", "label"]
    )
    return group_into_lists(positions, doc_idx, len(offsets) - 1)


def _blocks(
    codes: np.ndarray, offsets: np.ndarray, scan: LicenseScanConfig
) -> pa.Array:
    positions = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0))
    bigrams = scan.pairs(codes[positions], codes[positions + 1])
    doc_idx = parent_indices(offsets, positions)
    mask = np.isin(bigrams, scan.tokens) & (positions + 1 < offsets[doc_idx + 1])
    positions = positions[mask]
    token_idx = np.searchsorted(scan.tokens, bigrams[mask])
    doc_starts = offsets[doc_idx[mask]]
    aligned_starts = positions - (positions - doc_starts) % scan.stride
    block_starts = np.stack(
        [aligned_starts, np.maximum(aligned_starts - scan.stride, doc_starts)]
    )
    starts, token_idx = np.divmod(
        sorted_set((block_starts * len(scan.tokens) + token_idx).ravel()),
        len(scan.tokens),
    )
    unique_starts, first_idx = np.unique(starts, return_index=True)
    doc_idx = parent_indices(offsets, unique_starts)
    tokens = to_list_array(scan.tokens[token_idx], np.append(first_idx, len(token_idx)))
    blocks = pa.StructArray.from_arrays(
        [unique_starts - offsets[doc_idx], tokens], ["block_start", "tokens"]
    )
    return group_into_lists(blocks, doc_idx, len(offsets) - 1)


def _join_templates(scanned_df: DataFrame, scan: LicenseScanConfig) -> DataFrame:
    """Return matching block-template pairs. Collected and broadcast data is bounded by the size of the templates."""
    spark = scanned_df.sparkSession
    blocks_df = scanned_df.select("row", "doc_id", inline("blocks"))
    token_counts = dict(
        blocks_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    sorted_tokens = sorted(
        scan.tokens.tolist(), key=lambda token: token_counts.get(token, 0)
    )
    token_ranks = {token: rank for rank, token in enumerate(sorted_tokens)}
    template_ranks = [
        sorted(token_ranks[token] for token in tokens.tolist())
        for tokens in scan.template_tokens
    ]
    min_overlaps = [
        math.ceil(round(scan.containment * len(tokens), 9)) for tokens in template_ranks
    ]
    templates = [
        {
            "template": idx,
            "label": template.label,
            "family": template.family,
            "wanted": template_ranks[idx],
        }
        for idx, template in enumerate(scan.templates)
    ]
    prefixes = [
        {
            "rank": token,
            "template": idx,
            "needed": min_overlaps[idx],
            "template_rest": len(tokens) - pos,
        }
        for idx, tokens in enumerate(template_ranks)
        for pos, token in enumerate(tokens[: len(tokens) - min_overlaps[idx] + 1])
    ]
    ranks, templates, prefixes = (
        broadcast(spark.createDataFrame(pa.Table.from_pylist(rows)))
        for rows in (
            [{"token": token, "rank": rank} for token, rank in token_ranks.items()],
            templates,
            prefixes,
        )
    )
    block_keys = ["row", "doc_id", "block_start"]
    overlap = array_intersect("ranks", "wanted")
    return (
        blocks_df.where(size("tokens") >= min(min_overlaps))
        .select(*block_keys, explode("tokens").alias("token"))
        .join(ranks, "token")
        .groupBy(block_keys)
        .agg(sort_array(collect_list("rank")).alias("ranks"))
        .select("*", posexplode("ranks").alias("place", "rank"))
        .join(prefixes, "rank")
        .where(size("ranks") >= col("needed"))
        .where(least(size("ranks") - col("place"), "template_rest") >= col("needed"))
        .join(templates, "template")
        # The join emits a pair once per shared prefix token, so deduplicate by keeping only the first.
        .where((array_min(overlap) == col("rank")) & (size(overlap) >= col("needed")))
        .select(
            *block_keys,
            "template",
            "label",
            "family",
            (size(overlap) / size("wanted")).alias("containment"),
        )
    )
