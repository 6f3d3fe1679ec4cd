"""Vector search and question answering over the collection. Answers use the stub generator by default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lotline.functions.prompts import PROMPT_TEMPLATE
from lotline.jobs.answer import (
    Answering,
    answer_all,
    read_answers,
    with_question_vectors,
)
from lotline.jobs.cell_index import build_cell_index, build_segments
from lotline.jobs.index import index_tree, reembed
from lotline.models.encoders import Encoder, token_count_encoder
from lotline.models.generators import Generator, digest_generator
from lotline.operators import answers
from lotline.operators.approx_search import recall_by_filter
from lotline.operators.comparables import find_similar_listings
from lotline.operators.scoring import Search
from lotline.operators.search import find_nearest_chunks
from lotline.plans.inputs import (
    INPUT_VECTOR_SPACE,
    load_input_chunks,
    load_input_collection,
    load_listing_tree,
    create_scratch_collection,
    tables,
)
from lotline.plans.rehearsal import deliveries, replay_batches
from lotline.sources.scratch import materialize, scratch_folder
from lotline.sources.tables import read_table, repartition_small_scan
from lotline.streaming.answering import start_answering

STUB_ENCODER = token_count_encoder()
STUB_GENERATOR = digest_generator()


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _exact(
    spark: SparkSession, data_dir: str, search: Search, details: Sequence[str] = ()
) -> DataFrame:
    questions, chunks = tables(spark, data_dir, "questions", "indexed_chunks")
    return find_nearest_chunks(
        questions, chunks, INPUT_VECTOR_SPACE.size, search, details
    )


def _run_approx_search(spark: SparkSession, data_dir: str, search: Search) -> DataFrame:
    index = build_cell_index(
        load_input_chunks(spark, data_dir), scratch_folder(spark, "cell-index")
    )
    return index.search(_questions(spark, data_dir), search)


def _generate_answers(
    spark: SparkSession, data_dir: str, settings: Answering
) -> DataFrame:
    collection = load_input_collection(spark, data_dir)
    questions = _questions(spark, data_dir)
    return answer_all(
        collection, questions, settings, scratch_folder(spark, "answers")
    ).drop("sources")


def similarity_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the exact top-k nearest chunks for each question."""
    return _exact(spark, data_dir, Search(k))


def filtered_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the exact top-k chunks among those matching each question's district and price cap."""
    return _exact(spark, data_dir, Search(k, filtered=True), ["location", "price"])


def top_k_listings(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top-k listings, each scored by its best chunk so that one long ad cannot dominate the results."""
    return _exact(spark, data_dir, Search(k, per_document=True))


def approx_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the approximate top-k chunks per question, using a persisted cell index to skip most comparisons."""
    return _run_approx_search(spark, data_dir, Search(k))


def approx_filtered_top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Run a filtered approximate search that still fills the top k when the filters are highly selective."""
    return _run_approx_search(spark, data_dir, Search(k, filtered=True))


def approx_search_recall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Measure recall against exact search per filter type, to assess whether the cell index is reliable."""
    search = Search(k, filtered=True)
    exact_hits = _exact(spark, data_dir, search)
    approx_hits = _run_approx_search(spark, data_dir, search)
    return recall_by_filter(_questions(spark, data_dir), exact_hits, approx_hits)


def approx_similar_listings(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find listings similar to each listing, for recommendations and price comparisons."""
    return find_similar_listings(
        read_table(spark, data_dir, "indexed_chunks"), INPUT_VECTOR_SPACE.size, k
    )


def cluster_index_vectors(
    spark: SparkSession, data_dir: str, cell_count: int = 16
) -> DataFrame:
    """Return each usable chunk's market segment and its cosine similarity to the segment centroid."""
    segments = build_segments(
        load_input_chunks(spark, data_dir),
        scratch_folder(spark, "segments"),
        cell_count,
    )
    return segments.members.drop("embedding")


def reembed_and_search(
    spark: SparkSession, data_dir: str, encoder: Encoder = STUB_ENCODER
) -> DataFrame:
    """Re-embed the collection and the question text with the same encoder, then run a filtered search."""
    questions, chunks = tables(spark, data_dir, "questions", "indexed_chunks")
    collection = create_scratch_collection(spark)
    reembed(repartition_small_scan(chunks), collection, encoder)
    snapshot = collection.open(spark, encoder.space)
    embedded_questions = materialize(with_question_vectors(questions, encoder))
    return find_nearest_chunks(
        embedded_questions, snapshot.chunks, snapshot.space.size, Search(filtered=True)
    )


def assemble_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's hits and their metadata as context for the language model."""
    return answers.build_contexts(
        _exact(spark, data_dir, Search(), answers.CONTEXT_COLUMNS)
    ).drop("sources")


def render_prompt(
    spark: SparkSession, data_dir: str, template: str = PROMPT_TEMPLATE
) -> DataFrame:
    """Render a batch inference prompt for each question that has hits after filtering."""
    hits = _exact(spark, data_dir, Search(filtered=True), answers.CONTEXT_COLUMNS)
    prompts = answers.prompts(_questions(spark, data_dir), hits, template)
    return prompts.where(col("hit_count") > 0).select("question_id", "prompt")


def answer_questions(
    spark: SparkSession, data_dir: str, generator: Generator = STUB_GENERATOR
) -> DataFrame:
    """Run the answer job on each question's five nearest chunks and return the saved answers."""
    return _generate_answers(
        spark, data_dir, Answering(generator, Search(), PROMPT_TEMPLATE)
    )


def answer_questions_filtered(
    spark: SparkSession, data_dir: str, generator: Generator = STUB_GENERATOR
) -> DataFrame:
    """Run the answer job with each question's district and price cap applied before retrieval."""
    return _generate_answers(
        spark, data_dir, Answering(generator, Search(filtered=True), PROMPT_TEMPLATE)
    )


def index_and_answer(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder = STUB_ENCODER,
    generator: Generator = STUB_GENERATOR,
) -> DataFrame:
    """Index the listing files, then embed and answer the questions against the new collection."""
    collection = create_scratch_collection(spark)
    index_tree(spark, load_listing_tree(spark, data_dir), collection, encoder)
    settings = Answering(generator, Search(filtered=True), encoder=encoder)
    return answer_all(
        collection,
        _questions(spark, data_dir),
        settings,
        scratch_folder(spark, "answers"),
    )


def stream_answer_questions(
    spark: SparkSession, data_dir: str, generator: Generator = STUB_GENERATOR
) -> DataFrame:
    """Process the questions as a stream, restarting halfway, and return the answers with their sources."""
    collection = load_input_collection(spark, data_dir)
    answers_dir = scratch_folder(spark, "answers")
    settings = Answering(generator, Search(filtered=True), PROMPT_TEMPLATE)
    batches = deliveries(_questions(spark, data_dir), col("question_id"))
    replay_batches(
        batches,
        lambda stream, schedule: start_answering(
            stream, collection, settings, answers_dir, schedule
        ),
    )
    return read_answers(spark, answers_dir).drop("hit_count")
