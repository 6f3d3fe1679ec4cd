"""Embed and answer questions in batch, and save the results."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lotline.functions.prompts import ADVISER_PROMPT, NO_DATA, NO_MATCHING_DATA
from lotline.jobs.cell_index import open_cell_index
from lotline.models.encoders import Encoder
from lotline.models.generators import Generator
from lotline.operators.answers import CONTEXT_COLUMNS, answers, prompts
from lotline.operators.inference import with_embedding
from lotline.operators.scoring import Search
from lotline.operators.search import find_nearest_chunks
from lotline.sources.collection import Collection, with_vector_space
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.snapshots import Snapshot, Table

ANSWERS = Table(
    "answers",
    {
        "question_id": "bigint",
        "hit_count": "int",
        "sources": "array<string>",
        "answer": "string",
    },
    bucket_by="question_id div 1024",
)
QUESTION_VECTORS = Table(
    "question_vectors", {"question_id": "bigint", "embedding": "array<float>"}
)


@dataclass(frozen=True)
class Answering:
    """Configuration for question answering.

    search: the number of chunks to retrieve per question (``k``) and whether to apply its filters.
    encoder: embeds the questions. If unset, they must already have an ``embedding`` column.
    cell_index_dir: a saved cell index for approximate search. If unset, the search is exact.
    """

    generator: Generator
    search: Search = Search()
    template: str = ADVISER_PROMPT
    encoder: Encoder | None = None
    cell_index_dir: str | None = None


class QuestionAnswerer:
    """Answers questions from a collection that is opened once and reused across calls."""

    def __init__(
        self, spark: SparkSession, collection: Collection, settings: Answering
    ):
        self._spark, self._settings = spark, settings
        self._opened = collection.open(
            spark, settings.encoder.space if settings.encoder else None
        )
        self._index = (
            open_cell_index(self._opened, settings.cell_index_dir)
            if settings.cell_index_dir
            else None
        )

    def retrieve(self, questions: DataFrame) -> DataFrame:
        """Return each question's hits with their text and metadata."""
        if self._settings.encoder:
            questions = materialize(
                with_question_vectors(questions, self._settings.encoder)
            )
        if self._index:
            return self._index.search(questions, self._settings.search, CONTEXT_COLUMNS)
        return find_nearest_chunks(
            questions,
            self._opened.chunks,
            self._opened.space.size,
            self._settings.search,
            CONTEXT_COLUMNS,
        )

    def answer(self, questions: DataFrame) -> DataFrame:
        """Return one row per question, with its ``hit_count``, ``sources`` and ``answer``."""
        prompts_df = prompts(
            questions, self.retrieve(questions), self._settings.template
        )
        fallback = NO_MATCHING_DATA if self._settings.search.filtered else NO_DATA
        return answers(prompts_df, self._settings.generator, fallback)

    def ask(
        self, question: str, location: str | None = None, max_price: float | None = None
    ) -> str:
        """Answer a single text question. Requires an encoder, and a filtered search if any filter is given."""
        if not self._settings.encoder:
            raise ValueError("A question given as text needs an encoder.")
        if (location or max_price) and not self._settings.search.filtered:
            raise ValueError("A location or a price cap needs Search(filtered=True).")
        question_df = self._spark.range(0, 1, numPartitions=1).select(
            col("id").alias("question_id"),
            lit(question).alias("question"),
            lit(location).cast("string").alias("q_location"),
            lit(max_price).cast("double").alias("max_price"),
        )
        with scratch_scope():
            return self.answer(question_df).first()["answer"]


def with_question_vectors(questions: DataFrame, encoder: Encoder) -> DataFrame:
    return with_embedding(questions, "question", encoder)


@scratch_scope()
def answer_all(
    collection: Collection, questions: DataFrame, settings: Answering, answers_dir: str
) -> DataFrame:
    """Open the collection once, answer every question, and return the saved answers."""
    spark = questions.sparkSession
    answers_df = QuestionAnswerer(spark, collection, settings).answer(questions)
    return (
        Snapshot.latest(spark, answers_dir)
        .rewrite(ANSWERS, answers_df)
        .commit()
        .read(ANSWERS)
    )


def read_answers(spark: SparkSession, answers_dir: str) -> DataFrame:
    return Snapshot.latest(spark, answers_dir).read(ANSWERS)


def embed_all(questions: DataFrame, encoder: Encoder, vectors_dir: str) -> DataFrame:
    """Deduplicate and embed the questions, then save the vectors with the encoder's name and vector size."""
    vectors_df = with_question_vectors(
        questions.select("question_id", "question").distinct(), encoder
    )
    snapshot = with_vector_space(
        Snapshot.latest(questions.sparkSession, vectors_dir), encoder.space
    )
    return (
        snapshot.rewrite(QUESTION_VECTORS, vectors_df).commit().read(QUESTION_VECTORS)
    )
