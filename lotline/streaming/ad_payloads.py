"""Add payloads to the crawl's raw store as detail responses arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotline.operators.frontier import get_earliest_payloads
from lotline.operators.lookup import LookupTable
from lotline.sources.crawl_state import RAW_ADS, KNOWN_IDS
from lotline.sources.snapshots import Snapshot
from lotline.streaming.batches import Schedule, start_batches


def start_payload_merge(
    responses: DataFrame, state_dir: str, schedule: Schedule
) -> StreamingQuery:
    """Insert the first valid payload for each known ID that has none stored. Existing rows are never overwritten.

    Each batch reads only the ID columns of the crawl state, and only from the buckets that match its IDs.
    """

    def process_batch(snapshot: Snapshot, batch_df: DataFrame, _: int) -> Snapshot:
        response_ids = LookupTable.of(batch_df.select("list_id").distinct())
        known_ids = snapshot.read_matching(KNOWN_IDS, response_ids, "list_id")
        stored_ids = snapshot.read_matching(RAW_ADS, response_ids, "list_id").select(
            "list_id"
        )
        pending_ids = known_ids.join(stored_ids, "list_id", "left_anti")
        return snapshot.append(
            RAW_ADS,
            get_earliest_payloads(batch_df).join(pending_ids, "list_id", "left_semi"),
        ).fold(RAW_ADS)

    return start_batches(responses, state_dir, process_batch, schedule)
