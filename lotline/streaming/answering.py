"""Answer a stream of questions against a collection that is opened once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotline.jobs.answer import ANSWERS, QuestionAnswerer, Answering
from lotline.operators.lookup import LookupTable
from lotline.sources.collection import Collection
from lotline.sources.scratch import materialize
from lotline.sources.snapshots import Snapshot
from lotline.streaming.batches import Schedule, start_batches


def start_answering(
    questions: DataFrame,
    collection: Collection,
    config: Answering,
    answers_dir: str,
    schedule: Schedule,
) -> StreamingQuery:
    """Append each batch's answers to the answers table, deduplicating by ``question_id`` within and across batches."""
    answerer = QuestionAnswerer(questions.sparkSession, collection, config)

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, _: int) -> Snapshot:
        answered = snapshot.read_matching(
            ANSWERS, LookupTable.of(batch_df.select("question_id")), "question_id"
        )
        unanswered = materialize(
            batch_df.dropDuplicates(["question_id"]).join(
                answered, "question_id", "left_anti"
            )
        )
        return snapshot.append(ANSWERS, answerer.answer(unanswered)).fold(ANSWERS)

    return start_batches(questions, answers_dir, process_batch, schedule)
