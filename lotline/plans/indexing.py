"""Queries that index listing texts into a vector collection. Embeddings use the stub encoder by default."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from lotline.functions.frames import union_by_name
from lotline.functions.text import text_length
from lotline.jobs.answer import embed_all
from lotline.jobs.chain import Chain, run_pipeline
from lotline.jobs.index import index_store, index_tree, read_corpus
from lotline.jobs.purge import purge
from lotline.models.encoders import Encoder, token_count_encoder
from lotline.operators import chunking, corpus
from lotline.operators.search import count_vector_states
from lotline.plans.inputs import (
    ADS_DOMAIN,
    INPUT_VECTOR_SPACE,
    TREE_ROOT_NAME,
    load_listing_tree,
    create_scratch_collection,
    init_crawl_state,
    tables,
)
from lotline.plans.rehearsal import (
    PlannedStop,
    replay_batches,
    stop_now,
    split_topic_by_offset,
)
from lotline.schemas import FILE, empty_dataframe
from lotline.sources.document_store import append_documents, read_documents
from lotline.sources.file_tree import TableTree
from lotline.sources.scratch import materialize, scratch_folder
from lotline.sources.tables import read_table, repartition_small_scan
from lotline.sources.topics import FolderTopic
from lotline.streaming.index_updates import start_index_updates

log = logging.getLogger(__name__)

STUB_ENCODER = token_count_encoder()
_MAX_LOGGED_ERRORS = 10


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, load_listing_tree(spark, data_dir)).texts


def scan_corpus_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read listing files as text, dropping invalid bytes rather than whole files. Log the first few skipped files."""
    texts, skipped = read_corpus(spark, load_listing_tree(spark, data_dir))
    for path, _, detail in skipped.take(_MAX_LOGGED_ERRORS):
        log.warning("Skipped %s: %s", path, detail)
    return texts


def report_skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file skipped by the publish or index job, with the reason, so that it can be repaired."""
    return corpus.find_skipped_files(load_listing_tree(spark, data_dir))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each listing into numbered chunks of at most 500 characters that overlap by at most 100."""
    return chunking.chunk_documents(
        _read_texts(spark, data_dir).select("doc_path", "text")
    )


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize documents and chunks to estimate the index size before incurring embedding costs."""
    return chunking.summarize_chunks(_read_texts(spark, data_dir))


def build_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Run the full index job on the listing files and return the indexed chunks."""
    collection = create_scratch_collection(spark)
    index_tree(spark, load_listing_tree(spark, data_dir), collection, encoder)
    return collection.open(spark, encoder.space).chunks


def index_stored_documents(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Index the latest stored version of each file and return the indexed chunks."""
    collection = create_scratch_collection(spark)
    index_store(read_table(spark, data_dir, "stored_documents"), collection, encoder)
    return collection.open(spark, encoder.space).chunks.drop("source")


def crawl_to_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Process fetched responses through the crawl state, topic and document store, and return the indexed chunks."""
    work_dir = scratch_folder(spark, "chain")
    collection = create_scratch_collection(spark)
    state_dir = init_crawl_state(spark, data_dir)
    topic = FolderTopic(f"{work_dir}/topic")
    config = Chain(
        state_dir,
        topic,
        f"{work_dir}/checkpoint",
        f"{work_dir}/store",
        collection,
        ADS_DOMAIN,
    )
    pages, responses = tables(spark, data_dir, "listing_pages", "detail_responses")
    run_pipeline(config, repartition_small_scan(pages), responses, encoder)
    return collection.open(spark, encoder.space).chunks.drop("source")


def purge_deleted_files(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Count rows and chunks per stored path before and after purging files deleted from the file tree."""
    store_dir = scratch_folder(spark, "store")
    collection = create_scratch_collection(spark)
    append_documents(read_table(spark, data_dir, "stored_documents"), store_dir)
    index_store(read_documents(spark, store_dir), collection, encoder)

    def count_rows_and_chunks(stage: str) -> DataFrame:
        rows = (
            read_documents(spark, store_dir)
            .fillna({"file_path": ""})
            .groupBy("file_path")
        )
        chunks = collection.open(spark).chunks.groupBy(
            col("doc_path").alias("file_path")
        )
        return union_by_name(
            rows.agg(count("*").alias(f"rows_{stage}")),
            chunks.agg(count("*").alias(f"chunks_{stage}")),
        )

    counts_before = materialize(count_rows_and_chunks("before"))
    purge(spark, load_listing_tree(spark, data_dir), store_dir, collection)
    count_columns = ("rows_before", "rows_after", "chunks_before", "chunks_after")
    per_path = union_by_name(counts_before, count_rows_and_chunks("after")).groupBy(
        "file_path"
    )
    return per_path.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in count_columns)
    )


def stream_update_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Stream the topic into a collection, restarting halfway, and return the indexed chunks."""
    collection = create_scratch_collection(spark)
    batches = split_topic_by_offset(read_table(spark, data_dir, "topic_messages"))
    replay_batches(
        batches,
        lambda stream, schedule: start_index_updates(
            stream, collection, encoder, schedule
        ),
    )
    return collection.open(spark, encoder.space).chunks.drop("source")


def replace_vector_index(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Summarize the chunks visible to readers after an empty, an interrupted and a completed rebuild."""
    collection = create_scratch_collection(spark)

    def summarize_collection(stage: str) -> DataFrame:
        per_document = collection.open(spark).chunks.groupBy(
            lit(stage).alias("stage"), "doc_path"
        )
        return per_document.agg(
            count("*").alias("chunk_count"),
            F.sum(text_length("chunk_text")).alias("total_size"),
        )

    collection.save(read_table(spark, data_dir, "indexed_chunks"), INPUT_VECTOR_SPACE)
    index_tree(
        spark,
        TableTree(empty_dataframe(spark, FILE), TREE_ROOT_NAME),
        collection,
        encoder,
    )
    after_empty = summarize_collection("empty")
    with suppress(PlannedStop):
        index_tree(
            spark,
            load_listing_tree(spark, data_dir),
            collection,
            encoder,
            check=stop_now,
        )
    after_interruption = summarize_collection("stopped")
    index_tree(spark, load_listing_tree(spark, data_dir), collection, encoder)
    return union_by_name(
        after_empty, after_interruption, summarize_collection("rebuilt")
    )


def open_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a collection, reopen it by name and count chunks by vector state to show why any are unsearchable."""
    collection = create_scratch_collection(spark)
    collection.save(read_table(spark, data_dir, "indexed_chunks"), INPUT_VECTOR_SPACE)
    index = collection.open(spark, INPUT_VECTOR_SPACE)
    return count_vector_states(index.chunks, index.space.size)


def embed_questions(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Embed every logged question and return the saved vectors."""
    return embed_all(
        read_table(spark, data_dir, "question_log"),
        encoder,
        scratch_folder(spark, "question-vectors"),
    )
