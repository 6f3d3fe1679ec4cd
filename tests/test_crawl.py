"""Tests for the crawl job on a small crawl history. Malformed response bodies and files are synthetic."""

import itertools
import json

import pytest
from pyspark.sql.functions import unix_millis

from lotline import schemas
from lotline.jobs import crawl
from lotline.operators import crawl_history, frontier, raw_ads, responses
from lotline.operators.lookup import LookupTable
from lotline.plans.rehearsal import PlannedStop, stop_after
from lotline.sources.crawl_state import (
    RAW_ADS,
    CrawlState,
    export_json,
    import_json,
    read_crawl_state,
    write_crawl_state,
)
from lotline.sources.json_files import split_json_files
from lotline.sources.snapshots import CorruptStateError, Snapshot
from tests.support import (
    at,
    create_df,
    physical_plan,
    collect_sorted_tuples,
    write_files,
)


def page(page_number, *ids, hours=0):
    return (
        1,
        page_number,
        200,
        json.dumps({"ads": [{"list_id": list_id} for list_id in ids]}),
        at(hours),
    )


@pytest.fixture
def saved(spark):
    return CrawlState(
        create_df(spark, schemas.KNOWN_ID, zip("12")),
        create_df(spark, schemas.RAW_AD, [("1", '{"old":1}')]),
    )


@pytest.fixture
def pages(spark):
    rows = [
        page(0, 2, 3, None),
        (1, 1, 500, None, at()),
        page(2, "3", 4, 5),
        (1, 3, 200, "{}", at()),
    ]
    return create_df(spark, schemas.LISTING_PAGE, rows)


@pytest.fixture
def details(spark):
    rows = [
        ("1", 1, 200, '{"new":1}', at()),
        ("1", 1, 404, None, at()),
        ("2", 1, 200, '{"v":"a"}', at(2)),
        ("2", 1, 200, '{"v":"c"}', at(1)),
        ("2", 1, 200, '{"v":"b"}', at(1)),
        ("2", 1, 404, None, at()),
        ("3", 1, 404, None, at()),
        ("4", 1, 503, "{}", at()),
        ("5", 1, 200, "<html>", at()),
        ("stranger", 1, 200, "{}", at()),
    ]
    return create_df(spark, schemas.DETAIL_RESPONSE, rows)


def test_refresh_stores_earliest_payloads_and_is_idempotent(
    tmp_path, saved, pages, details
):
    write_crawl_state(saved, str(tmp_path))
    for _ in range(2):
        state = crawl.refresh(str(tmp_path), pages, details)
        assert collect_sorted_tuples(state.ids) == list(zip("1245"))
        assert collect_sorted_tuples(state.ads) == [
            ("1", '{"old":1}'),
            ("2", '{"v":"b"}'),
        ]
    assert collect_sorted_tuples(frontier.get_unstored_ids(*state)) == list(zip("45"))


def test_refresh_writes_known_ids_once(tmp_path, pages, details):
    crawl.refresh(str(tmp_path), pages, details)
    assert len(list((tmp_path / "known_ids").iterdir())) == 1


def test_read_matching_filters_by_bucket_and_includes_linked_ads(spark, tmp_path):
    ads = spark.range(200).selectExpr("string(id) as list_id", "'{}' as raw_json")
    ads.where("id < 100").write.parquet(str(tmp_path / "outside"))
    snapshot = Snapshot.latest(spark, str(tmp_path / "state")).link(
        RAW_ADS, str(tmp_path / "outside")
    )
    lookup_ids = LookupTable.of(
        create_df(spark, schemas.KNOWN_ID, zip(["7", "150", "900"]))
    )
    matched_ads = snapshot.append(RAW_ADS, ads.where("id >= 100")).read_matching(
        RAW_ADS, lookup_ids, "list_id"
    )
    assert collect_sorted_tuples(matched_ads, "list_id") == [("150",), ("7",)]
    assert "In(bucket" in physical_plan(matched_ads)


def test_missing_state_is_treated_as_empty(tmp_path, pages):
    state = crawl.collect_ids(str(tmp_path / "new"), pages)
    assert (collect_sorted_tuples(state.ids), collect_sorted_tuples(state.ads)) == (
        list(zip("2345")),
        [],
    )


def test_failed_commit_preserves_previous_state(
    spark, tmp_path, saved, pages, details, monkeypatch
):
    write_crawl_state(saved, str(tmp_path))
    monkeypatch.setattr(
        Snapshot, "commit", lambda snapshot: stop_after(0)(snapshot.number)
    )
    with pytest.raises(PlannedStop):
        crawl.refresh(str(tmp_path), pages, details)
    assert [
        collect_sorted_tuples(table) for table in read_crawl_state(spark, str(tmp_path))
    ] == [collect_sorted_tuples(table) for table in saved]


def test_store_details_resumes_without_rewriting_committed_parts(spark, tmp_path):
    state_dir = str(tmp_path)
    ids = [str(number) for number in range(10, 40)]
    crawl.collect_ids(
        state_dir, create_df(spark, schemas.LISTING_PAGE, [page(0, *ids, "gone")])
    )
    rows = [(list_id, 1, 200, "{}", at()) for list_id in ids] + [
        ("gone", 1, 404, None, at())
    ]
    detail_responses = create_df(spark, schemas.DETAIL_RESPONSE, rows)
    with pytest.raises(PlannedStop):
        crawl.store_details(
            state_dir, detail_responses, saves=2, after_save=stop_after(0)
        )
    [first_part] = Snapshot.latest(spark, state_dir).parts_of(RAW_ADS)
    assert 0 < first_part.rows < len(ids)
    state = crawl.store_details(state_dir, detail_responses, saves=2)
    assert (
        collect_sorted_tuples(state.ids)
        == collect_sorted_tuples(state.ads, "list_id")
        == list(zip(ids))
    )
    existing_part, new_part = Snapshot.latest(spark, state_dir).parts_of(RAW_ADS)
    assert (existing_part, new_part.rows) == (first_part, len(ids) - first_part.rows)


def test_extracted_ids_match_json_parser_for_mixed_type_arrays(spark):
    elements = [
        {"list_id": 1},
        {"list_id": "01", "ads": [{"list_id": 9}]},
        {},
        None,
        4,
        "",
        "x",
        [],
        [{"list_id": 8}],
    ]
    ads_by_page = [
        [{"list_id": 3**100}],
        *map(list, itertools.product(elements, repeat=3)),
    ]
    rows = [
        (1, page_number, 200, json.dumps({"ads": ads, "shown": 3}), at())
        for page_number, ads in enumerate(ads_by_page)
    ]
    expected = [
        (page_number, position, str(ad["list_id"]))
        for page_number, ads in enumerate(ads_by_page)
        for position, ad in enumerate(ads)
        if isinstance(ad, dict) and "list_id" in ad
    ]
    extracted_ids = responses.extract_listed_ids(
        create_df(spark, schemas.LISTING_PAGE, rows)
    )
    assert (
        collect_sorted_tuples(extracted_ids, "page", "position", "list_id") == expected
    )


def test_numeric_ids_preserve_precision_regardless_of_sibling_elements(spark):
    cases = list(
        itertools.product(["2147000123.0", "1" * 45, "7"], ["{}", "1", '{"a":1,"a":2}'])
    )
    bodies = [
        f'{{"ads":[{sibling},{{"list_id":{list_id},"a":1,"a":2}}]}}'
        for list_id, sibling in cases
    ]
    pages = create_df(
        spark,
        schemas.LISTING_PAGE,
        [(1, page_number, 200, body, at()) for page_number, body in enumerate(bodies)],
    )
    expected = [
        (page_number, 1, list_id) for page_number, (list_id, _) in enumerate(cases)
    ]
    assert (
        collect_sorted_tuples(
            responses.extract_listed_ids(pages), "page", "position", "list_id"
        )
        == expected
    )


def test_duplicate_json_keys_use_last_value_without_affecting_other_fields(spark):
    ads = create_df(
        spark,
        schemas.RAW_AD,
        [("1", '{"x":1,"x":2,"ad":{"title":"Nhà","price":"dear","price":5}}')],
    )
    assert collect_sorted_tuples(raw_ads.flatten_ads(ads), "title", "price") == [
        ("Nhà", 5)
    ]
    assert collect_sorted_tuples(raw_ads.profile_fields(ads)) == [
        ("price", "number", 1, 1),
        ("title", "string", 1, 1),
    ]


def test_posted_at_supports_full_timestamp_range(spark):
    max_millis = 2**63 // 1000
    times = {
        "far": 253_402_300_800_000,
        "first": -max_millis,
        "last": max_millis,
        "too far": max_millis + 1,
        "vast": 10**30,
    }
    ads = create_df(
        spark,
        schemas.RAW_AD,
        [(name, json.dumps({"ad": {"posted_ms": ms}})) for name, ms in times.items()],
    )
    posted_millis = dict(
        collect_sorted_tuples(
            raw_ads.flatten_ads(ads), "list_id", unix_millis("posted_at")
        )
    )
    assert posted_millis == times | {"too far": None, "vast": None}


def test_ad_is_repriced_only_when_non_null_prices_differ(spark):
    low_price = '{"ad":{"price":1}}'
    high_price = '{"ad":{"price":2}}'
    cases = {
        "dearer": (low_price, 200, high_price),
        "first": ("{}", 200, high_price),
        "gone": (low_price, 404, None),
    }
    cases |= {
        "mute": (low_price, 200, "{}"),
        "same": (low_price, 200, low_price),
        "unreachable": (low_price, 503, high_price),
    }
    ads = create_df(
        spark,
        schemas.RAW_AD,
        [(name, stored_json) for name, (stored_json, *_) in cases.items()],
    )
    detail_responses = create_df(
        spark,
        schemas.DETAIL_RESPONSE,
        [(name, 1, *response, at()) for name, (_, *response) in cases.items()],
    )
    assert collect_sorted_tuples(
        raw_ads.find_stale_ads(ads, detail_responses).drop("checked_at")
    ) == [
        ("dearer", "repriced", 1, 2),
        ("first", "priced", None, 2),
        ("gone", "removed", 1, None),
    ]


def test_cumulative_id_count_starts_from_known_ids(saved, pages):
    assert collect_sorted_tuples(
        crawl_history.count_new_ids_per_page(pages, saved.ids)
    ) == [(1, 0, 1, 3), (1, 2, 2, 5), (1, 3, 0, 5)]


def test_replay_handles_hot_key_spanning_multiple_blocks(spark, saved):
    listings = create_df(
        spark, schemas.LISTING_PAGE, [page(0, "hot", hours=hour) for hour in range(200)]
    )
    rows = [("hot", 1, 404, None, at(hour)) for hour in range(200)]
    rows += [("hot", 1, 200, "{}", at(hour)) for hour in (3.5, 120, 180)]
    states = crawl_history.replay_history(
        *saved, listings, create_df(spark, schemas.DETAIL_RESPONSE, rows)
    )
    assert collect_sorted_tuples(states) == [
        ("1", "stored", None, 0),
        ("2", "pending", None, 0),
        ("hot", "stored", at(120), 120),
    ]


def test_listing_requests_cover_large_page_range(spark):
    runs = create_df(
        spark, schemas.CRAWL_RUN, [(1, 12000, 1000, -2, 250_000, 20_000, at())]
    )
    requests = responses.build_listing_requests(runs, "https://host.example/50%")
    assert collect_sorted_tuples(
        requests.selectExpr("count(*)", "count(distinct page)", "min(page)")
    ) == [(250_002, 250_002, -2)]
    last_url = (
        "https://host.example/50%?region_v2=12000&cg=1000&o=4999980000&limit=20000"
    )
    assert collect_sorted_tuples(requests.where("page >= 249999"), "url") == [
        (last_url,)
    ]


def test_json_round_trip_preserves_ids_and_payloads(spark, tmp_path):
    ids = ["007", "7", "0", "1152921506753959494", 'da-"1"', "[x]", ""]
    payloads = [f'{{"ad": {{"title": "Nhà đẹp", "id": {3**100}}}}}', "null", '"tỷ"']
    payloads.append('[1e400, 0.12345678901234567890123, "},:"]')
    ads = [*zip(ids, payloads), ("cut", '{"ad":')]
    state = CrawlState(
        create_df(spark, schemas.KNOWN_ID, zip([*ids, "7", None])),
        create_df(spark, schemas.RAW_AD, ads),
    )
    export_dirs = str(tmp_path / "ids"), str(tmp_path / "ads")
    export_json(state, *export_dirs, file_bytes=40)

    texts = [path.read_text("utf-8") for path in (tmp_path / "ads").rglob("part-*")]
    assert len(texts) > 1 and "Nhà đẹp" in "".join(texts)
    expected = {list_id: json.loads(payload) for list_id, payload in zip(ids, payloads)}
    assert {
        key: value for text in texts for key, value in json.loads(text).items()
    } == expected
    imported = import_json(spark, *export_dirs)
    assert collect_sorted_tuples(imported.ids) == sorted(zip(ids))
    assert collect_sorted_tuples(imported.ads) == sorted(zip(ids, payloads))


def test_import_reads_indented_json_and_treats_missing_files_as_empty(spark, tmp_path):
    write_files(
        tmp_path, {"ids.json": json.dumps([12, "12", "012", None], indent=2).encode()}
    )
    state = import_json(spark, str(tmp_path / "ids.json"), str(tmp_path / "ads.json"))
    assert (collect_sorted_tuples(state.ids), collect_sorted_tuples(state.ads)) == (
        [("012",), ("12",)],
        [],
    )
    stored_ads = {"12": {"ad": {"title": "Nhà"}}, "012": []}
    write_files(
        tmp_path,
        {"ads.json": json.dumps(stored_ads, indent=2, ensure_ascii=False).encode()},
    )
    state = import_json(spark, str(tmp_path / "ids.json"), str(tmp_path / "ads.json"))
    assert {
        list_id: json.loads(payload)
        for list_id, payload in collect_sorted_tuples(state.ads)
    } == stored_ads


@pytest.mark.parametrize("content", [b"", b"[1, 2", b"[1] [2]", b"{}", b'["\xff"]'])
def test_import_rejects_corrupt_file(spark, tmp_path, content):
    write_files(tmp_path, {"ids/good.json": b"[]", "ids/bad.json": content})
    with pytest.raises(CorruptStateError):
        import_json(spark, str(tmp_path / "ids"), str(tmp_path / "ads"))


@pytest.mark.parametrize("piece_bytes", [1, 7, 100])
def test_large_json_file_splits_only_at_element_boundaries(
    spark, tmp_path, piece_bytes
):
    elements = [
        "\\",
        '\\",',
        "],[",
        "tỷ,",
        {"a": [1, {"b": "},{"}], "c": []},
        "\\" * 9 + '"',
        None,
        [[], [2, 3]],
    ] * 4
    input_dir = write_files(
        tmp_path,
        {
            "giam 50%/a+b.json": json.dumps(
                elements, indent=1, ensure_ascii=False
            ).encode()
        },
    )
    files = spark.read.format("binaryFile").load(input_dir, recursiveFileLookup=True)
    splits = [
        json.loads(content)
        for _, content in collect_sorted_tuples(
            split_json_files(files, b"[]", piece_bytes), "start", "content"
        )
    ]
    assert list(itertools.chain(*splits)) == elements
    assert max(map(len, splits)) < len(elements) / 2


def test_import_keeps_last_payload_per_id_across_file_splits(spark, tmp_path):
    write_files(
        tmp_path,
        {
            "a.json": b'{"2":9}',
            "b.json": b'{"1": {"v": 1}, "2": [1, 2], "3": "x,y", "1": {"v": 2}}',
        },
    )
    state = import_json(spark, str(tmp_path / "none"), str(tmp_path), piece_bytes=8)
    assert collect_sorted_tuples(state.ads) == [
        ("1", '{"v": 2}'),
        ("2", "[1, 2]"),
        ("3", '"x,y"'),
    ]


def test_splitting_neither_hides_nor_introduces_json_errors(spark, tmp_path):
    valid = [b"[ ]", b"[1]", b" [1, null] "]
    corrupt = [
        b"[1,,2]",
        b"[1, ]",
        b"[ ,1]",
        b"[1,2",
        b"[1,",
        b"[1],[2]",
        b"[1,2] [3,4]",
        b'["a,b]',
        b"[1,2}",
        b"1,2]",
    ]
    input_dir = write_files(
        tmp_path, {f"{index}": content for index, content in enumerate(valid + corrupt)}
    )
    rejected_indices = set()
    for path, _, content in collect_sorted_tuples(
        split_json_files(spark.read.format("binaryFile").load(input_dir), b"[]", 1)
    ):
        try:
            json.loads(content)
        except ValueError:
            rejected_indices.add(int(path.rpartition("/")[2]))
    assert [(valid + corrupt)[index] for index in sorted(rejected_indices)] == corrupt
