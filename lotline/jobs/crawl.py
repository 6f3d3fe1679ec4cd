"""Update the persisted crawl state from fetched listing pages and ad details."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from lotline.functions.frames import union_by_name
from lotline.operators.frontier import (
    get_candidate_ids,
    get_earliest_payloads,
    get_unstored_ids,
    drop_removed_ids,
)
from lotline.operators.lookup import LookupTable
from lotline.operators.responses import extract_listed_ids
from lotline.sources.crawl_state import RAW_ADS, KNOWN_IDS, CrawlState, read_crawl_state
from lotline.sources.scratch import materialize, scratch_scope
from lotline.sources.snapshots import Snapshot

log = logging.getLogger(__name__)


@scratch_scope()
def refresh(state_dir: str, pages: DataFrame, responses: DataFrame) -> CrawlState:
    """Add listed IDs, store new payloads and drop removed ads in a single commit. Return the committed state.

    The refresh is idempotent, and existing payloads are neither modified nor rewritten.
    """
    state = Snapshot.latest(pages.sparkSession, state_dir)
    candidate_ids = union_by_name(
        state.read(KNOWN_IDS), materialize(extract_listed_ids(pages).select("list_id"))
    )
    pending_ids = get_unstored_ids(candidate_ids, state.read(RAW_ADS))
    state = _merge_payloads(
        state,
        get_earliest_payloads(responses).join(pending_ids, "list_id", "left_semi"),
    )
    _drop_delisted_ids(state, candidate_ids, responses).commit()
    return read_crawl_state(pages.sparkSession, state_dir)


def collect_ids(state_dir: str, pages: DataFrame) -> CrawlState:
    """Run only the first stage: commit the union of the known IDs and the IDs listed on the pages."""
    state = Snapshot.latest(pages.sparkSession, state_dir)
    state = state.rewrite(KNOWN_IDS, get_candidate_ids(state.read(KNOWN_IDS), pages))
    log.info("%d IDs are known or listed", state.added_count(KNOWN_IDS))
    state.commit()
    return read_crawl_state(pages.sparkSession, state_dir)


@scratch_scope()
def store_details(
    state_dir: str,
    responses: DataFrame,
    saves: int = 1,
    after_save: Callable[[int], None] | None = None,
) -> CrawlState:
    """Run only the second stage: store the payloads of pending IDs in ``saves`` commits, then drop removed ads.

    IDs are hashed into one bucket per commit. Pending IDs are derived solely from the committed state, so an
    interrupted job resumes with the unstored IDs and skips the response bodies of those already stored.
    """
    if saves < 1:
        raise ValueError("There must be at least one save.")
    state = Snapshot.latest(responses.sparkSession, state_dir)
    pending_ids = LookupTable.of(
        get_unstored_ids(state.read(KNOWN_IDS), state.read(RAW_ADS))
    )
    for bucket in range(saves):
        ids_in_bucket = pending_ids.where(
            pmod(xxhash64("list_id"), lit(saves)) == bucket
        )
        state = _merge_payloads(
            state, get_earliest_payloads(ids_in_bucket.attach_to(responses, "list_id"))
        ).commit()
        if after_save:
            after_save(bucket)
    _drop_delisted_ids(state, state.read(KNOWN_IDS), responses).commit()
    return read_crawl_state(responses.sparkSession, state_dir)


def _merge_payloads(state: Snapshot, payloads: DataFrame) -> Snapshot:
    state = state.append(RAW_ADS, payloads)
    log.info("%d new payloads stored", state.added_count(RAW_ADS))
    return state.fold(RAW_ADS)


def _drop_delisted_ids(
    state: Snapshot, known_ids: DataFrame, responses: DataFrame
) -> Snapshot:
    state = state.rewrite(
        KNOWN_IDS, drop_removed_ids(known_ids, state.read(RAW_ADS), responses)
    )
    log.info("%d IDs remain known", state.added_count(KNOWN_IDS))
    return state
