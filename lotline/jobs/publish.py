"""Publish documents to the topic. Publishing is stateless, so a rerun sends every document again."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, isnotnull

from lotline.operators.corpus import get_skipped_documents, parse_documents
from lotline.operators.messages import encode_messages
from lotline.operators.raw_ads import ads_to_documents
from lotline.sources.file_tree import FileTree, open_tree
from lotline.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishReport:
    """Counts from a publish run. ``skipped`` is lazily evaluated and lists each unpublished path with the reason."""

    found: int
    queued: int
    skipped: DataFrame


def publish_documents(documents: DataFrame, topic: Topic) -> PublishReport:
    """Publish each document with non-null content as a keyed JSON message, collecting counts in the same pass."""
    observation = Observation()
    observed_df = documents.observe(
        observation, count("*").alias("found"), count("content").alias("queued")
    )
    topic.publish(encode_messages(observed_df.where(isnotnull("content"))))
    report = PublishReport(**observation.get, skipped=get_skipped_documents(documents))
    log.info("Queued %d of %d documents", report.queued, report.found)
    if report.queued < report.found:
        log.warning(
            "Skipped %d documents that have no readable text",
            report.found - report.queued,
        )
    return report


def publish_tree(
    spark: SparkSession, root: FileTree | str, topic: Topic
) -> PublishReport:
    """Publish every valid UTF-8 ``*.txt`` file under ``root``. Nothing is published if ``root`` does not exist."""
    return publish_documents(parse_documents(open_tree(spark, root)), topic)


def publish_ads(ads: DataFrame, domain: str, topic: Topic) -> PublishReport:
    """Publish the text of every stored ad that has a description, as a file named after its ID."""
    return publish_documents(ads_to_documents(ads, domain), topic)
