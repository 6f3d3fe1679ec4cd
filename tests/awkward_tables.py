"""Generate small input tables that cover the edge cases the schemas allow.

All data is synthetic, including the deliberately corrupted bytes and JSON. Each table has a hot key with about a third
of the rows, frequent timestamp ties, and duplicate rows wherever they are allowed.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from lotline.sources.tables import INPUT_TABLES, table_path
from tests.support import arrow_table, at

DOMAINS = [
    "007",
    "7",
    "Nha",
    "nha",
    "",
    "loai=ban",
    "giam 50%",
    "_nhap",
    "nhà phố",
    "2025-03-01",
    "a/b",
    " x ",
    "😀",
]
DOMAINS += [
    "\uffee",
    "__HIVE_DEFAULT_PARTITION__",
    "dài" * 120,
    "x._COPYING_",
    "tab\there",
]
IDS = [str(number) for number in range(100, 140)] + [
    "012",
    "12",
    "da-1",
    "1152921506753959494",
    "",
    ' "q" ',
]
LOCATIONS = (
    ["quận 9"] * 6
    + ["quận 7"] * 3
    + ["quận9", "quận 09", "quận 1 và 2", "quận " + "9" * 25, "", None, None]
)
PRICE_CAPS = [None, None, None, 0.0, -1.0, 1.07e9, 2e9, 3e9, 5e9, float("inf")]
BROKEN_JSON = [
    None,
    "",
    " ",
    "<html>",
    '{"ad":{"title":"cu',
    '{"a":1} junk',
    "{} {}",
    "1,2",
    "{'a':1}",
    "1]",
]


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_timestamp(rng: random.Random):
    return at(
        rng.choice([0, 0, 0, 1, 23.999, 24, 100, 167.9999, 168, 169, 200, 520, 700])
    ) + timedelta(microseconds=rng.choice([0, 0, 1, 1999]))


def _random_listing_text(rng: random.Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(["", " \n\u00a0\n", "😀", "a" * 1200, "{context} %s $1 \\"])
    district = rng.choice(
        [
            "Quận 9",
            "Quận 9",
            "QUẬN 09",
            "quận\u00a07",
            "quận\n2",
            "Q.9",
            "quận " + "1" * 22,
        ]
    )
    area = rng.choice(
        [
            "70m2",
            "50 M2",
            "70.5m2",
            "0m2",
            "61m²",
            "9" * 20 + "m2",
            f"{rng.randint(20, 200)} m2",
        ]
    )
    price = rng.choice(
        [
            "2,5 tỷ",
            "1.07 tỷ",
            "3 TỶ",
            "0 tỷ",
            "850 triệu",
            "1.200.5 tỷ",
            "7" * 30 + " tỷ",
            "4\u2003tỷ",
        ]
    )
    words = [
        "nhà",
        "Đẹp",
        "gần\u00a0chợ",
        "~1",
        "\ufffd",
        "\n",
        "\n\n",
        "\n\n\n",
        "x" * rng.choice([3, 99, 499, 520]),
    ]
    return f"Bán nhà {district}, {area}, giá {price} " + " ".join(
        rng.choices(words, k=rng.choice([0, 5, 40]))
    )


def _generate_text_files(rng: random.Random) -> list:
    folders = ["hot/", "", "007/", "7/", "a/b c/hot/", "v1.2/", "loai=ban/", "_nhap/"]
    name_templates = ["{}.txt"] * 6 + [
        ".{}.txt",
        "_{}.txt",
        "{}.TXT",
        "{}.md",
        "{}",
        "{}.txt.bak",
        "y+z %20 {}.txt",
    ]
    files = {}
    for i in range(120):
        content = (
            _random_listing_text(rng)
            .replace("\n", rng.choice(["\n", "\n", "\r\n", "\r"]))
            .encode()
        )
        corrupted = [
            content[:-1] + b"\xe1\xbb",
            b"\xef\xbb\xbf" + content,
            b"\r\xff\n" + content + b"\xed\xa0\x80",
            None,
        ]
        files[
            _skewed_choice(rng, folders) + rng.choice(name_templates).format(i % 50)
        ] = rng.choice([content] * 12 + corrupted)
    return list(files.items())


def _document(rng: random.Random, paths: list) -> dict:
    path = _skewed_choice(rng, paths)
    filename = (
        rng.choice(["index.txt", ""]) if path is None else path.rpartition("/")[2]
    )
    return {
        "domain": _skewed_choice(rng, DOMAINS),
        "filename": filename,
        "content": _random_listing_text(rng),
        "file_path": path,
    }


def _generate_topic_messages(rng: random.Random, paths: list) -> list:
    offsets, rows = {3: 65_500, 0: 0, 11: 2**40}, []
    for _ in range(400):
        document = _document(rng, paths)
        key = rng.choice(
            [f"{document['domain']}_{document['filename']}".encode()] * 9
            + [b"shared", b"\xff", None]
        )
        schema_mismatches = [
            {"domain": 7},
            {"content": {"k": [1, True]}},
            {"filename": None},
            {"extra": [1]},
        ]
        payload = json.dumps(
            document | rng.choice([{}] * 20 + schema_mismatches),
            ensure_ascii=rng.random() < 0.3,
        )
        corrupted = [
            payload.replace("domain", "Domain"),
            f"[{payload}]",
            payload + "x",
            "null",
            *BROKEN_JSON,
        ]
        payload = rng.choice([payload] * 80 + corrupted)
        message = (
            key,
            None if payload is None else payload.encode(),
            _random_timestamp(rng),
        )
        if rows and rng.random() < 0.3:
            message = _skewed_choice(rng, rows)[:3]
        partition = _skewed_choice(rng, list(offsets))
        offsets[partition] += rng.choice([1] * 12 + [2, 70_000])
        rows.append((*message, partition, offsets[partition]))
    return [*rows, (None, None, at(), 5, 9)]


def _generate_stored_documents(rng: random.Random, paths: list) -> list:
    rows = [
        (
            *_document(rng, paths).values(),
            _random_timestamp(rng),
            _random_timestamp(rng),
        )
        for _ in range(120)
    ]
    return rows + [_skewed_choice(rng, rows) for _ in range(30)]


def _random_payload(rng: random.Random) -> str:
    field_values = {
        "title": ["Nhà đẹp", "", 5, None],
        "description": [_random_listing_text(rng)] * 4 + [["x"], None],
        "kind": ["căn hộ", True],
        "district": ["Quận 9", "QUẬN 09", 9, None],
        "price": [
            1_070_000_000,
            3e9,
            0,
            -5,
            "5000000000",
            "12\n",
            "1.5",
            "thỏa thuận",
            None,
            True,
        ],
        "area_m2": [70, 50.5, "050", "", {"v": 1}],
        "posted_ms": [1_740_603_390_645, -1, 1.5, 2.0, "17", 2**62],
        "photos": [[], ["a", None, {}], "[1]", None],
        "Price": [1],
        "a.b c": [{}],
    }
    ad = {
        name: rng.choice(values)
        for name, values in field_values.items()
        if rng.random() < 0.8
    }
    payload = json.dumps({"ad": ad}, ensure_ascii=False, indent=rng.choice([None, 2]))
    return rng.choice(
        [payload] * 20
        + ["{}", "[]", "null", '"text"', "7", '{"ad":null}', '{"ad":{}}', '{"ad":[1]}']
    )


def _random_page_body(rng: random.Random) -> str | None:
    def random_ad():
        list_id = _skewed_choice(rng, IDS[5:])
        as_number = (
            list_id.isdigit() and not list_id.startswith("0") and rng.random() < 0.7
        )
        ad = {"list_id": int(list_id) if as_number else list_id}
        return rng.choice(
            [ad] * 14
            + [{"list_id": None}, {"List_ID": 1}, None, 4, '{"list_id":9}', [ad]]
        )

    body = json.dumps({"ads": [random_ad() for _ in range(rng.randint(0, 8))]})
    malformed_bodies = [
        "{}",
        "[]",
        '"ads"',
        '{"ads":null}',
        '{"ads":{"list_id":1}}',
        '{"ads":"[]"}',
        body + "]",
        *BROKEN_JSON,
    ]
    return rng.choice(malformed_bodies) if rng.random() < 0.3 else body


def _generate_crawl_tables(rng: random.Random) -> dict:
    def random_status():
        return rng.choice([200] * 10 + [304, 399, 400, 404, 429, 503, None])

    pages = [
        (
            _skewed_choice(rng, [1, 2, 3, 99]),
            rng.randint(0, 7),
            random_status(),
            _random_page_body(rng),
            _random_timestamp(rng),
        )
        for _ in range(70)
    ]
    details = []
    for _ in range(200):
        response = rng.choice(
            [
                (200, _random_payload(rng)),
                (200, rng.choice(BROKEN_JSON)),
                (404, "{}"),
                (404, None),
            ]
        )
        response = rng.choice([response] * 4 + [(410, "{}"), (429, None), (None, "{}")])
        details.append(
            (
                _skewed_choice(rng, [*IDS[5:], "stranger"]),
                rng.choice([1, 2, 99]),
                *response,
                _random_timestamp(rng),
            )
        )
    page_ranges = [(0, 6), (3, 9), (2, 2), (5, 1), (2**31 - 3, 2**31 - 1)]
    return {
        "crawl_runs": [
            (run_id, 12000, 1000, *page_range, 20, at())
            for run_id, page_range in enumerate(page_ranges, 1)
        ],
        "listing_pages": pages + rng.sample(pages, 8),
        "detail_responses": details + rng.sample(details, 20),
        "known_ids": [
            (list_id,) for list_id in [*IDS[:5], *IDS[8:25], *IDS[8:11], None, None]
        ],
        "raw_ads": [
            (list_id, _random_payload(rng))
            for list_id in [*IDS[20:30], "", *(f"0{n}" for n in range(200, 260))]
        ]
        + [
            ("cut", '{"ad":{"description":"x"'),
            ("tail", '{"ad":{"description":"x"}}}'),
        ],
    }


def _generate_search_tables(rng: random.Random) -> dict:
    np_rng = np.random.default_rng(5)
    centroids = np_rng.normal(size=(6, 64))
    duplicate_vector = (centroids[0] + 0.3 * np_rng.normal(size=64)).tolist()

    def random_embedding():
        vector = (
            (rng.choice(centroids) + 0.4 * np_rng.normal(size=64))
            * rng.choice([1, 1, 1e-20, 1e20])
        ).tolist()
        invalid_vectors = [None, [], vector[:32], vector + [1.0], [0.0] * 63 + [-0.0]]
        invalid_vectors += [
            vector[:63] + [last]
            for last in (None, float("nan"), float("inf"), float("-inf"))
        ]
        return (
            rng.choice(invalid_vectors)
            if rng.random() < 0.1
            else rng.choice([duplicate_vector, vector, vector])
        )

    chunks = []
    for i in range(260):
        path = rng.choice(["a/", "A/", "😀/", "\uffee/"]) + f"{i}.txt"
        price = rng.choice(
            [None, 0.0, 1.07e9, 2e9, 3e9, *[rng.randint(10, 60) * 1e8] * 30, 9e11]
        )
        metadata = (
            rng.choice(LOCATIONS),
            price,
            rng.choice([None, 0, 5, *[rng.randint(40, 80)] * 30]),
        )
        for chunk_id in rng.sample(
            range(400), 150 if i == 0 else rng.choice([1, 1, 2])
        ):
            chunks.append(
                (
                    path,
                    chunk_id,
                    _random_listing_text(rng)[:500],
                    f"{i % 9}.txt",
                    *metadata,
                    random_embedding(),
                )
            )

    def random_question(question_id):
        text = rng.choice(
            [
                None,
                "",
                " ",
                "{context} {question} %s",
                "Nhà ĐẸP quận 9",
                "gần\u00a0chợ giá 3 tỷ",
            ]
        )
        return (
            question_id,
            text,
            rng.choice([None, None, "Quận 9", "quận 99", *LOCATIONS]),
            rng.choice(PRICE_CAPS),
        )

    log_rows = [(*random_question(i), _random_timestamp(rng)) for i in range(150)]
    return {
        "indexed_chunks": chunks,
        "questions": [(*random_question(i), random_embedding()) for i in range(-5, 55)],
        "question_log": log_rows + [_skewed_choice(rng, log_rows) for _ in range(50)],
    }


def _write(folder: Path, tables: dict) -> None:
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), table_path(folder, name)
        )


def write_awkward(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    files = _generate_text_files(rng)
    paths = [path for path, _ in files[:30]] + ["elsewhere/1.txt", "", None, None]
    tables = {
        "text_files": files,
        "topic_messages": _generate_topic_messages(rng, paths),
        "stored_documents": _generate_stored_documents(rng, paths),
        **_generate_crawl_tables(rng),
        **_generate_search_tables(rng),
    }
    _write(folder, {name: rng.sample(rows, len(rows)) for name, rows in tables.items()})


def write_empty(folder: Path) -> None:
    _write(folder, {})
