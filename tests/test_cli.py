"""End-to-end tests that run CLI commands in typical workflow order."""

import json
import re
import shlex

import pyarrow.parquet as pq
import pytest

from lotline import schemas
from lotline.cli import main, get_named_queries
from lotline.functions.prompts import NO_MATCHING_DATA
from lotline.jobs.answer import read_answers
from lotline.sources.collection import Collection
from tests.support import arrow_table, at, collect_sorted_tuples, write_files


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command):
        main(shlex.split(command.replace("@", f"{tmp_path}/")))
        return capsys.readouterr().out.strip()

    return run_command


def test_files_to_answers_pipeline(spark, tmp_path, run):
    write_files(
        tmp_path / "files",
        {
            "a/1.txt": "Căn hộ Quận 9 giá 2 tỷ".encode(),
            "b/2.txt": "Đất Quận 2".encode(),
        },
    )
    pq.write_table(
        arrow_table(schemas.QUESTION_BASE, [(1, "căn hộ", "quận 9", None)]),
        tmp_path / "questions",
    )
    (tmp_path / "files" / "self.txt").symlink_to("self.txt")
    for _ in range(2):
        assert run("publish --root @files --topic @topic").startswith(
            "Skipped self.txt (unreadable): "
        )
        run("ingest --topic @topic --store @store --checkpoint @checkpoint --drain")
    assert "b/2.txt" in run("report --store @store")
    assert "_lotline/replaced/" in run("compact --store @store")
    assert len(list((tmp_path / "store").glob("domain=*/*.parquet"))) == 2
    run("index --store @store --collections @collections --cell-index @cells")
    run(
        "update-index --topic @topic --checkpoint @live-checkpoint --drain --collections @collections --name live"
    )
    run(
        "answer --collections @collections --cell-index @cells --questions @questions --filtered --out @answers"
    )
    [(sources, answer)] = collect_sorted_tuples(
        read_answers(spark, str(tmp_path / "answers")), "sources", "answer"
    )
    assert sources == ["a/1.txt"]
    assert (
        run("ask 'căn hộ' --location 'quận 9' --collections @collections --name live")
        == answer
    )
    assert (
        run("ask 'căn hộ' --max-price 1e9 --collections @collections")
        == NO_MATCHING_DATA
    )
    write_files(tmp_path / "fewer", {"a/1.txt": b""})
    assert "stored_paths=1, indexed_paths=1" in run(
        "purge --root @fewer --store @store --collections @collections"
    )


def test_crawl_to_index_is_idempotent(spark, tmp_path, run):
    pages = [(1, 0, 200, '{"ads":[{"list_id":"07"},{"list_id":8}]}', at())]
    details = [
        ("07", 1, 200, '{"ad":{"title":"Nhà","description":"2 tỷ"}}', at()),
        ("8", 1, 200, "{}", at()),
    ]
    pq.write_table(arrow_table(schemas.LISTING_PAGE, pages), tmp_path / "pages")
    pq.write_table(arrow_table(schemas.DETAIL_RESPONSE, details), tmp_path / "details")
    path_options = (
        "state",
        "pages",
        "details",
        "topic",
        "checkpoint",
        "store",
        "collections",
    )
    for _ in range(2):
        report = run(
            "crawl-to-index --domain d "
            + " ".join(f"--{name} @{name}" for name in path_options)
        )
        assert "payloads=2, messages=1, documents=1, chunks=1" in report
        chunks = Collection(str(tmp_path / "collections")).open(spark).chunks
        assert collect_sorted_tuples(chunks, "doc_path", "chunk_text", "price") == [
            ("d/07.txt", "Nhà\n2 tỷ", 2e9)
        ]


def test_crawl_import_update_and_export(tmp_path, run):
    write_files(tmp_path, {"ids.json": b"[1, 2]", "ads.json": b'{"1": {}}'})
    pages = [(1, 0, 200, '{"ads":[{"list_id":3}]}', at())]
    details = [("2", 1, 404, None, at()), ("3", 1, 200, "[3]", at())]
    pq.write_table(arrow_table(schemas.LISTING_PAGE, pages), tmp_path / "pages")
    pq.write_table(arrow_table(schemas.DETAIL_RESPONSE, details), tmp_path / "details")
    run("import-crawl --state @state --ids @ids.json --ads @ads.json")
    run(
        "frontier --state @state --pages @pages --base-url https://host.example --out @urls"
    )
    assert sorted(pq.read_table(tmp_path / "urls")["url"].to_pylist()) == [
        f"https://host.example/{n}" for n in (2, 3)
    ]
    run("crawl --state @state --pages @pages --details @details")
    run("export-crawl --state @state --ids @ids --ads @ads")
    exported = [
        json.loads(path.read_bytes())
        for name in ("ids", "ads")
        for path in (tmp_path / name).rglob("part-*")
    ]
    assert exported == [[1, 3], {"1": {}, "3": [3]}]


def test_named_queries_are_documented_and_run(run, data_root):
    assert all(query.__doc__ for query in get_named_queries().values())
    assert re.search(
        r"\|\s*domain\|\s*rank\|", run(f"query rank_domains {data_root / 'sf0.001'}")
    )
