"""End-to-end pipeline job: fetched responses to topic, document store and vector collection."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lotline.jobs import crawl
from lotline.jobs.index import index_store
from lotline.jobs.publish import publish_ads
from lotline.models.encoders import Encoder
from lotline.sources.collection import Collection
from lotline.sources.document_store import appended_count, open_store, read_documents
from lotline.sources.topics import Topic
from lotline.streaming.batches import Schedule
from lotline.streaming.ingest import start_ingest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Chain:
    """Storage locations for each pipeline stage, and the domain under which ads are published."""

    state_dir: str
    topic: Topic
    checkpoint: str
    store_dir: str
    collection: Collection
    domain: str


@dataclass(frozen=True)
class PipelineReport:
    """Total payloads stored after a run, and the number of messages, documents and chunks written by that run."""

    payloads: int
    messages: int
    documents: int
    chunks: int


def run_pipeline(
    config: Chain, pages: DataFrame, responses: DataFrame, encoder: Encoder
) -> PipelineReport:
    """Refresh the crawl state, publish every stored ad, ingest the topic and index the store.

    Only the latest version of each ad is indexed, so a rerun produces the same collection.
    """
    spark = pages.sparkSession
    appended_before = appended_count(open_store(spark, config.store_dir))
    publish_report = publish_ads(
        crawl.refresh(config.state_dir, pages, responses).ads,
        config.domain,
        config.topic,
    )
    start_ingest(
        spark, config.topic, config.store_dir, Schedule(config.checkpoint, drain=True)
    ).awaitTermination()
    ingested_count = (
        appended_count(open_store(spark, config.store_dir)) - appended_before
    )
    index_report = index_store(
        read_documents(spark, config.store_dir), config.collection, encoder
    )
    report = PipelineReport(
        publish_report.found, publish_report.queued, ingested_count, index_report.chunks
    )
    log.info("Finished: %s", report)
    return report
