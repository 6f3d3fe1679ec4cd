"""Substring deduplication: find passages that repeat across documents and remove the later copies.

1. Each text is reduced to compact windows under several hash functions, and the windows are grouped by min-hash.
2. Each window is first compared with the earliest window that has its min-hash, so even a passage in a third of all
   documents yields only one candidate per copy. An interval join keeps the spans where enough hashes agree on the
   source position.
3. Candidates are verified against the tokens at that position.
4. The earliest window can be a false positive that masks a true duplicate. Spans that are shared under every hash but
   match no source exactly are therefore grouped by exact fingerprint.
5. A near duplicate can be masked in the same way, or have too few agreeing hashes. All tokens in the corpus are
   therefore counted, and each span that may still contain a duplicate is compared with every earlier document that
   could be its source, starting with those in which its tokens first occur. Sources are looked up per group of spans
   and compared in tiles, where a bound prunes most pairs. This step uses no hash sampling and does not cap the number
   of documents per token.

Every exact duplicate is therefore found. For a near duplicate that begins and ends with the same shingles as its
source, the reported words cover every shingle the two share. Only verified matches are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lotline.functions.text import digest
from lotline.llm import borrowed_tokens, compact_windows, open_stretches, parcels
from lotline.llm.arrays import pack_binary, ranges, unpack_binary
from lotline.llm.compact_windows import PassageSearchConfig
from lotline.llm.frames import (
    join_groups,
    deduplicate_by_id,
    merge_intervals,
    with_salt,
    merge_salt_masks,
    staged,
    texts,
)
from lotline.llm.words import WHITESPACE, WordBatch, split_batches
from lotline.operators.lookup import LookupTable
from lotline.sources.scratch import materialize

# Excerpts are aligned to multiples of this many tokens, so that copies of a passage request the same few excerpts.
_EXCERPT_GRID = 32
# Each partition holds the windows or tokens of roughly this many bytes of text.
_PART_BYTES = 12 << 20
# Python tasks are expensive to start, so each processes several partitions, holding one in memory at a time.
_PARTITIONS_PER_TASK = 6
# The token data is larger than the corpus, so it is counted in this many passes, with one on disk at a time.
_TOKEN_SHARES = 2
# Target number of spans per group. A group is larger only if more spans than this have the same leader.
_SPANS_PER_GROUP = 256
# Approximate size limit for each side (spans and sources) of a comparison tile.
_TILE_BYTES = 4 << 20
# A text can be replicated to many tiles, so tiles run in waves. Each writes about this fraction of the corpus to disk.
_WAVE_FRACTION = 0.5


@staged
def repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Find passages that are exact or near duplicates of a passage in a document with a smaller ID.

    Returns ``doc_id``, ``start``, ``end``, ``source_id``, ``source_start``, ``source_end`` and ``similarity``. Offsets
    are in words, zero-based and end-exclusive, and passages may overlap. Words are split on whitespace, with A to Z
    lowercased. Repeats within a document are ignored, and null, empty and short texts yield no passages. Rows with a
    null ID are dropped, and for duplicate IDs the greatest text is used.
    """
    docs = deduplicate_by_id(texts(docs))
    unique_docs = _deduplicate_texts(docs)
    corpus_bytes = unique_docs.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
    parts = max(
        corpus_bytes // _PART_BYTES + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    return _add_missed_passages(
        _find_minhash_passages(docs, parts, search), docs, unique_docs, parts, search
    )


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove the passages found by :func:`repeated_passages` from each document, keeping first occurrences.

    Returns ``doc_id``, ``n_words``, ``n_repeated_words`` (words in a passage shared with any earlier or later
    document), ``n_removed_words``, ``has_repeat`` and the remaining ``text``. Words are removed with their trailing
    whitespace, and all other characters are preserved. Null and duplicate IDs are handled as in
    :func:`repeated_passages`, and a null text becomes an empty string.
    """
    passages = repeated_passages(docs, search)
    duplicate_spans = passages.select("doc_id", "start", "end")
    all_spans = duplicate_spans.union(
        passages.select("source_id", "source_start", "source_end").distinct()
    )
    word_count = F.sum(col("end") - col("start"))
    repeated = (
        merge_intervals(all_spans, ["doc_id"])
        .groupBy("doc_id")
        .agg(word_count.alias("n_repeated_words"))
    )
    spans_to_remove = sort_array(collect_list(struct("start", "end"))).alias("cuts")
    removed = (
        merge_intervals(duplicate_spans, ["doc_id"])
        .groupBy("doc_id")
        .agg(word_count.alias("n_removed_words"), spans_to_remove)
    )
    count_cols = ["n_repeated_words", "n_removed_words"]
    return (
        deduplicate_by_id(texts(docs))
        .join(repeated.join(removed, "doc_id", "left"), "doc_id", "left")
        .fillna(0, count_cols)
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_repeated_words long, n_removed_words long, n_words long, text string",
        )
        .select(
            "doc_id",
            "n_words",
            *count_cols,
            (col("n_repeated_words") > 0).alias("has_repeat"),
            "text",
        )
    )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the first document ID for each distinct text as ``source_id``. Later copies are redundant as sources."""
    by_text = docs.groupBy(
        digest("text").alias("digest"), octet_length("text").alias("size")
    )
    return materialize(
        by_text.agg(
            F.min("doc_id").alias("source_id"), count("*").alias("copies")
        ).drop("digest")
    )


@staged
def _find_minhash_passages(
    docs: DataFrame, parts: int, search: PassageSearchConfig
) -> DataFrame:
    """Find passages using compact windows. Intermediate tables are deleted to free disk space for the exact search."""
    build_windows = partial(compact_windows.windows, search=search)
    verification = _verify_candidates(
        _find_shared_records(
            docs,
            build_windows,
            compact_windows.WINDOW_SCHEMA,
            "min_hash",
            "centre",
            parts,
        ),
        docs,
        search,
    )
    missed = _find_missed_repeats(verification, parts, search)
    return _to_word_offsets(
        verification.select("doc_id", inline("passages")).unionByName(missed), search
    )


def _num_tasks(df: DataFrame, parts: int) -> int:
    return max(
        parts // _PARTITIONS_PER_TASK,
        2 * df.sparkSession.sparkContext.defaultParallelism,
    )


def _group_by_partition(
    df: DataFrame, parts: int, partition_col: str = "part"
) -> GroupedData:
    return df.repartitionById(min(parts, _num_tasks(df, parts)), partition_col).groupBy(
        partition_col
    )


def _find_shared_records(
    df: DataFrame,
    to_records: Callable,
    record_schema: pa.Schema,
    key: str,
    position_col: str,
    parts: int,
) -> DataFrame:
    """Expand batches with ``to_records`` and keep the records whose key occurs in several documents.

    Each record gets the first such document as ``source_id`` and the offset to the key's position there as ``shift``.
    """
    packed = df.mapInArrow(
        lambda batches: parcels.partition_by_key(to_records(batches), key, parts),
        parcels.schema(["is_hot", *record_schema.names]),
    )
    schema = from_arrow_schema(parcels.bundle_schema(record_schema, key))
    bundles = materialize(
        _group_by_partition(packed, parts).applyInArrow(
            lambda part: parcels.bundle_shared_keys(
                part, key, position_col, record_schema
            ),
            schema,
        )
    )
    hot_bundles = materialize(
        _with_first_occurrence(bundles.where(isnotnull(key)), key)
    )
    resolved = bundles.where(isnull(key)).select(hot_bundles.columns).union(hot_bundles)
    shared = resolved.select(inline("records"), "source_id", "source_place")
    return shared.withColumn("shift", col("source_place") - col(position_col)).drop(
        "source_place"
    )


def _with_first_occurrence(bundles: DataFrame, key: str) -> DataFrame:
    """Keep the bundles of hot keys shared by several documents, adding each key's first occurrence in any partition."""
    salted = with_salt(bundles.withColumn("doc_id", col("records")[0]["doc_id"]))
    earliest = F.min(struct("source_id", "source_place")).alias("earliest")
    groups = salted.groupBy(key).agg(
        earliest, F.max("latest").alias("latest"), merge_salt_masks()
    )
    groups = groups.where(col("earliest.source_id") < col("latest"))
    return join_groups(salted, groups, [key]).select("records", "earliest.*")


def _find_repeated_spans(
    shared: DataFrame, min_matches: int, search: PassageSearchConfig
) -> DataFrame:
    """Find token spans in which every minimum-length passage matches one earlier position ``min_matches`` times."""
    later_occurrences = shared.where(col("source_id") < col("doc_id"))
    return merge_intervals(
        later_occurrences, ["doc_id", "source_id", "shift"], min_matches
    ).withColumn("end", col("end") + search.width - 1)


def _with_text(df: DataFrame, docs: DataFrame) -> DataFrame:
    """Join a materialized table to its texts. With few IDs, the other documents are filtered out before the shuffle."""
    return df.join(
        LookupTable.of(df.select("doc_id")).select_from(docs, "doc_id"), "doc_id"
    )


def _build_candidates(
    shared: DataFrame, docs: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Collect candidate passages per document, each with a source excerpt padded to allow for insertions."""
    padding = _EXCERPT_GRID // 2
    excerpt_bounds = {
        "excerpt_start": floor(
            greatest(col("start") + col("shift") - padding, lit(0)) / _EXCERPT_GRID
        ),
        "excerpt_end": ceil((col("end") + col("shift") + padding) / _EXCERPT_GRID),
    }
    candidates = _find_repeated_spans(shared, search.agreeing_hashes, search)
    candidates = materialize(
        candidates.withColumns(
            {
                name: grid_index * _EXCERPT_GRID
                for name, grid_index in excerpt_bounds.items()
            }
        )
    )
    join_keys = ["source_id", *excerpt_bounds]
    salted = with_salt(candidates)
    requests = (
        salted.groupBy(join_keys)
        .agg(merge_salt_masks())
        .withColumnRenamed("source_id", "doc_id")
    )
    sources = materialize(
        requests.groupBy("doc_id").agg(
            collect_list(struct(*excerpt_bounds, "salts")).alias("wanted")
        )
    )
    excerpts = _with_text(sources, docs).mapInArrow(
        lambda batches: compact_windows.extract_excerpts(batches, search),
        compact_windows.EXCERPT_SCHEMA,
    )
    candidate = struct("start", "end", "source_id", "shift", "excerpt_start", "excerpt")
    return (
        join_groups(salted, excerpts, join_keys)
        .groupBy("doc_id")
        .agg(collect_list(candidate).alias("candidates"))
    )


@staged
def _verify_candidates(
    shared: DataFrame, docs: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Return each document's verified passages and the shared start positions that have no exact match among them."""
    shared_spans = merge_intervals(shared, ["doc_id"], search.hashes)
    spans_by_doc = shared_spans.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("shared")
    )
    candidate_docs = materialize(
        materialize(spans_by_doc).join(
            _build_candidates(shared, docs, search), "doc_id", "full"
        )
    )
    return _with_text(candidate_docs, docs).mapInArrow(
        lambda batches: compact_windows.verify(batches, search),
        compact_windows.VERIFICATION_SCHEMA,
    )


def _find_missed_repeats(
    verification: DataFrame, parts: int, search: PassageSearchConfig
) -> DataFrame:
    """Find exact duplicates among the unresolved start positions, which always include the first occurrence."""
    unresolved = verification.drop("passages")
    starts = _find_shared_records(
        unresolved,
        compact_windows.open_starts,
        compact_windows.UNRESOLVED_START_SCHEMA,
        "print",
        "start",
        parts,
    )
    shared = starts.withColumn("end", col("start") + 1)
    source_bounds = {
        f"source_{side}": col(side) + col("shift") for side in ("start", "end")
    }
    return (
        _find_repeated_spans(shared, 1, search)
        .withColumns({**source_bounds, "similarity": lit(1.0)})
        .drop("shift")
    )


def _to_word_offsets(passages: DataFrame, search: PassageSearchConfig) -> DataFrame:
    return passages.withColumns(
        {
            end_col: col(end_col) + search.shingle_words - 1
            for end_col in ("end", "source_end")
        }
    )


def _add_missed_passages(
    passages: DataFrame,
    docs: DataFrame,
    unique_docs: DataFrame,
    parts: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Add the passages that the min-hash search missed.

    First occurrences are checked first, which resolves most of a large duplicate group in linear time.
    """
    shared_tokens = _find_shared_tokens(docs, parts, search)
    covered = materialize(merge_intervals(passages, ["doc_id"]))
    candidate_docs = _find_candidate_docs(shared_tokens, covered, docs, parts, search)
    spans = _find_uncovered_spans(candidate_docs, covered, search).withColumn(
        "probes", array().cast("array<long>")
    )
    initial_matches = materialize(
        _match_spans_to_sources(
            spans, _first_occurrence_sources(spans), docs, unique_docs, parts, search
        )
    )

    checked_sources = spans.select(
        "doc_id", "start", col("first_holders").alias("tried")
    )
    unchecked_sources = coalesce(
        array_except("first_holders", "tried"), "first_holders"
    )
    spans = _find_uncovered_spans(
        candidate_docs,
        merge_intervals(
            covered.union(initial_matches.select(covered.columns)), ["doc_id"]
        ),
        search,
    )
    later_sources = _later_occurrence_sources(spans, shared_tokens, parts)
    spans = spans.join(checked_sources, ["doc_id", "start"], "left").withColumn(
        "first_holders", unchecked_sources
    )
    spans = spans.where(size("first_holders") + size("probes") > 0)
    remaining_matches = _match_spans_to_sources(
        spans,
        _first_occurrence_sources(spans).union(later_sources),
        docs,
        unique_docs,
        parts,
        search,
    )
    return passages.unionByName(initial_matches).unionByName(remaining_matches)


def _find_shared_tokens(
    docs: DataFrame, parts: int, search: PassageSearchConfig
) -> DataFrame:
    """Return packed rows with the positions of all tokens that also occur in an earlier document."""

    def run_pass(pass_index: int) -> DataFrame:
        part_range = range(pass_index * parts, (pass_index + 1) * parts)
        pack_occurrences = partial(
            borrowed_tokens.holdings,
            search=search,
            parts=_TOKEN_SHARES * parts,
            wanted=part_range,
        )
        grouped = _group_by_partition(
            docs.mapInArrow(
                lambda batches: pack_occurrences(batches),
                borrowed_tokens.OCCURRENCE_SCHEMA,
            ),
            parts,
        )
        return grouped.applyInArrow(
            lambda part: borrowed_tokens.find_shared_tokens(part, parts),
            borrowed_tokens.SHARED_TOKEN_SCHEMA,
        )

    return reduce(
        DataFrame.union,
        (materialize(run_pass(pass_index)) for pass_index in range(_TOKEN_SHARES)),
    )


def _find_candidate_docs(
    shared_tokens: DataFrame,
    covered: DataFrame,
    docs: DataFrame,
    parts: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Find documents that may contain a duplicate outside the ``covered`` words, with their shared tokens and text."""
    covered = covered.withColumn(
        "part", borrowed_tokens.document_partition(col("doc_id"), parts).cast("int")
    )
    cogrouped = _group_by_partition(
        shared_tokens.drop("key", "key_part"), parts
    ).cogroup(_group_by_partition(covered, parts))
    candidates = cogrouped.applyInArrow(
        lambda tokens, spans: borrowed_tokens.suspects(tokens, spans, search),
        borrowed_tokens.CANDIDATE_DOC_SCHEMA,
    )
    return materialize(_with_text(materialize(candidates), docs))


def _find_uncovered_spans(
    candidate_docs: DataFrame, covered: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Find spans whose shared tokens could belong to a duplicate and are not all within the ``covered`` words.

    Spans with the same ``leader`` share most of their sources, so they are assigned to the same ``group``.
    """
    covered_by_doc = covered.groupBy("doc_id").agg(
        collect_list(struct("start", "end")).alias("covered")
    )
    joined = candidate_docs.join(covered_by_doc.hint("merge"), "doc_id", "left")
    schema = from_arrow_schema(open_stretches.SPAN_SCHEMA)
    spans = materialize(
        joined.mapInArrow(
            lambda batches: open_stretches.find_candidate_spans(batches, search), schema
        )
    )
    return spans.withColumn(
        "group", pmod(xxhash64("leader"), lit(spans.count() // _SPANS_PER_GROUP + 1))
    )


def _first_occurrence_sources(spans: DataFrame) -> DataFrame:
    return spans.select("group", explode("first_holders").alias("source_id"))


def _later_occurrence_sources(
    spans: DataFrame, shared_tokens: DataFrame, parts: int
) -> DataFrame:
    """For each group, find the documents that contain a later occurrence of one of its probe tokens.

    Each probe is looked up once per group, regardless of how many spans contain it.
    """
    probes = spans.select("group", "doc_id", explode("probes").alias("token"))
    probes = probes.groupBy("group", "token").agg(F.max("doc_id").alias("latest"))
    probes = probes.withColumn(
        "part", pmod("token", lit(_TOKEN_SHARES * parts)).cast("int")
    )
    occurrences = _group_by_partition(
        shared_tokens.select("key_part", "key", "doc_id", "holders"), parts, "key_part"
    )
    matches = occurrences.cogroup(_group_by_partition(probes, parts)).applyInArrow(
        borrowed_tokens.later_holders, borrowed_tokens.GROUP_SOURCES_SCHEMA
    )
    sources = matches.select("groups", explode("source_ids").alias("source_id"))
    return sources.select(explode("groups").alias("group"), "source_id")


def _assign_tiles(spans: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split each group's spans into row blocks and its sources into column blocks, with one ``tile`` per block pair."""
    sized_spans = spans.withColumn("size", octet_length("tokens"))
    num_blocks = floor(F.sum("size") / _TILE_BYTES) + 1
    row_counts = sized_spans.groupBy("group").agg(num_blocks.alias("rows"))
    grids = LookupTable.of(
        row_counts.join(
            sources.groupBy("group").agg(num_blocks.alias("columns")), "group"
        )
    )

    def replicate_to_tiles(
        df: DataFrame, keys: list[str], hash_axis: str, explode_axis: str
    ) -> DataFrame:
        df = grids.attach_to(df, "group").withColumn(
            hash_axis, pmod(xxhash64(*keys), col(hash_axis))
        )
        df = df.withColumn(
            explode_axis, explode(sequence(lit(0), col(explode_axis) - 1))
        )
        return df.withColumn("tile", xxhash64("group", "rows", "columns"))

    return replicate_to_tiles(
        spans, ["doc_id", "start"], "rows", "columns"
    ), replicate_to_tiles(sources, ["source_id"], "columns", "rows")


def _match_spans_to_sources(
    spans: DataFrame,
    sources: DataFrame,
    docs: DataFrame,
    unique_docs: DataFrame,
    parts: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Find the passages that spans share with their group's ``sources``, without materializing the pairs as rows."""
    tiled_spans, sources = _assign_tiles(
        spans, materialize(sources.distinct().join(unique_docs, "source_id"))
    )
    sizes = sources.select("size").union(tiled_spans.select(octet_length("tokens")))
    num_waves = (
        int(
            (sizes.agg(F.sum("size")).first()[0] or 0)
            / (_WAVE_FRACTION * parts * _PART_BYTES)
        )
        + 1
    )
    wave_filters = (pmod("tile", lit(num_waves)) == wave for wave in range(num_waves))
    wave_results = (
        materialize(
            _compare_tiles(
                tiled_spans.where(in_wave), sources.where(in_wave), docs, parts, search
            )
        )
        for in_wave in wave_filters
    )
    earliest_source = F.min(
        struct("source_id", "source_start", "source_end", "similarity")
    ).alias("source")
    span_cols = ["doc_id", "start", "end"]
    return _to_word_offsets(
        reduce(DataFrame.union, wave_results)
        .groupBy(span_cols)
        .agg(earliest_source)
        .select(*span_cols, "source.*"),
        search,
    )


def _compare_tiles(
    tiled_spans: DataFrame,
    tiled_sources: DataFrame,
    docs: DataFrame,
    parts: int,
    search: PassageSearchConfig,
) -> DataFrame:
    """Cogroup spans and source texts by tile and compare them."""
    tiled_spans = tiled_spans.select(
        "tile", "doc_id", "start", "tokens", "is_open", "probes", "first_holders"
    )
    source_lookup = LookupTable.of(
        tiled_sources.select(col("tile").alias("source_tile"), "source_id")
    )
    sources = source_lookup.attach_to(
        docs.withColumnRenamed("doc_id", "source_id"), "source_id"
    )
    num_tasks = _num_tasks(docs, parts)
    # Tiles are small but compute-heavy, so fix the partition count to stop AQE from coalescing many into one task.
    spans_by_tile = tiled_spans.repartition(num_tasks, "tile").groupBy("tile")
    sources_by_tile = sources.repartition(num_tasks, "source_tile").groupBy(
        "source_tile"
    )
    return spans_by_tile.cogroup(sources_by_tile).applyInArrow(
        lambda left, right: open_stretches.verify(left, right, search),
        from_arrow_schema(open_stretches.PASSAGE_SCHEMA),
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = WordBatch.of(batch["text"], WHITESPACE)
        data, offsets = unpack_binary(batch["text"], np.uint8)
        doc_indices = batch["cuts"].value_parent_indices().to_numpy()
        word_starts = np.append(words.starts, len(data))
        start, end = (
            word_starts[words.bounds[doc_indices] + bound.to_numpy()]
            for bound in batch["cuts"].flatten().flatten()
        )
        removed_indices = ranges(
            start, np.minimum(end, offsets[doc_indices + 1]) - start
        )
        remaining_text = pack_binary(
            np.delete(data, removed_indices),
            offsets - np.searchsorted(removed_indices, offsets),
        ).view(pa.string())
        with_counts = batch.drop_columns(["text", "cuts"]).append_column(
            "n_words", pa.array(words.counts)
        )
        yield with_counts.append_column("text", remaining_text)
