"""Tests for column expressions on hand-written inputs. Corrupt bytes and malformed JSON are synthetic."""

import itertools
import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from lotline import schemas
from lotline.functions.filters import passes_filters
from lotline.functions.json_text import is_json, with_typed_members
from lotline.functions.listing import listing_metadata
from lotline.functions.prompts import ADVISER_PROMPT, PROMPT_TEMPLATE, prompt_text
from lotline.functions.text import decode_leniently, decode_strictly
from lotline.operators.answers import build_contexts
from lotline.operators.document_stats import size_stats
from lotline.operators.messages import (
    decode_messages,
    encode_messages,
    decode_valid_documents,
)
from lotline.sources.tables import read_table
from tests import brute_force
from tests.support import create_df, physical_plan, records, collect_sorted_tuples


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_df(spark, {"number": "int", "value": data_type}, enumerate(values))
    return [
        result
        for _, result in collect_sorted_tuples(
            df, "number", column_fn(col("value")).alias("result")
        )
    ]


def read_metadata(spark, texts):
    df = create_df(spark, {"text": "string"}, zip(texts)).withColumns(
        listing_metadata(col("text"))
    )
    return {row.pop("text"): row for row in records(df)}


def test_metadata_extraction_uses_simple_pattern_matching(spark):
    cases = {
        "Bán căn hộ Quận 9, 70m2, giá 2.5 tỷ": (2.5e9, 70, "quận 9"),
        "GIÁ 3 TỶ, 120 M2, QUẬN 12": (3e9, 120, "quận 12"),
        "2,5 tỷ 70.5m2 quận9": (5e9, 5, "quận9"),
        "3 tỷ 500 triệu 70m² quận Ba Đình": (3e9, None, None),
        "1.200.5 tỷ 1.200 m2 quận 09": (200.5e9, 200, "quận 09"),
        "4\xa0tỷ 50\xa0m2 quận\xa07": (4e9, 50, "quận\xa07"),
        "5 tỷ rồi 4 tỷ": (5e9, None, None),
        "2 ty\N{COMBINING HOOK ABOVE}": (None, None, None),
        "0 tỷ": (0, None, None),
        "1.07 tỷ": (1_070_000_000, None, None),
        f"{2**63}m2 rồi 5m2": (None, None, None),
        "7" * 300_000 + " và 2 tỷ": (2e9, None, None),
    }
    assert {
        text: tuple(row.values()) for text, row in read_metadata(spark, cases).items()
    } == cases


def test_metadata_extraction_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "1",
        "20",
        "007",
        ".",
        ",",
        " ",
        "\n",
        "\xa0",
        "\x1f",
        "tỷ",
        "TỶ",
        "m2",
        "M",
        "2",
        "Quận",
        "QUẬN",
        "３",
    ]
    texts = {"".join(rng.choices(fragments, k=12)) for _ in range(3000)}
    assert read_metadata(spark, texts) == {
        text: brute_force.parse_metadata(text) for text in texts
    }


def test_decoding_matches_python_on_invalid_utf8(spark):
    fragments = [
        b"~",
        b"0",
        b"1",
        b"\xef\xbf\xbd",
        b"\xef\xbf",
        b"\xbd",
        b"\xe1\xbb\xb7",
    ]
    fragments += [b"\xf0\x9f", b"\xed\xa0", b"\xc0", b"\xf4\x90", b"\xe0\x80", b"\xff"]
    contents = [b"".join(parts) for parts in itertools.product(fragments, repeat=4)]
    expected_lenient = [content.decode(errors="ignore") for content in contents]
    assert evaluate(spark, decode_leniently, contents, "binary") == expected_lenient
    expected_strict = [
        text if text.encode() == content else None
        for text, content in zip(expected_lenient, contents)
    ]
    assert evaluate(spark, decode_strictly, contents, "binary") == expected_strict


def test_json_must_be_one_complete_value(spark):
    valid = ["{}", "[]", " null ", "0", '""', '{"a":1,"a":2}', "1e400", "9" * 50]
    invalid = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "1,2",
        "1]",
        "[1,]",
        "NaN",
        "01",
        "{'a':1}",
        '"\t"',
        "\N{BOM}{}",
    ]
    assert evaluate(spark, is_json, valid + invalid) == [True] * len(valid) + [
        False
    ] * len(invalid)


def test_message_validation_checks_required_fields(spark):
    expected_reasons = {
        '{"domain":"a","filename":"1.txt","content":"tỷ","file_path":"a/1.txt"}': None,
        '{"domain":"a","filename":"2.txt","content":""}': None,
        '{"domain":7,"filename":"3.txt","content":"abc","extra":1}': None,
        '{"domain":"a","filename":"4.txt","content":null}': "no_content",
        '{"Domain":"a","filename":"5.txt","content":"x"}': "no_domain",
        '{"domain":"a","content":"x"}': "no_filename",
        '{"domain":"a","filename":"6.txt","content":"x"': "malformed",
        "null": "malformed",
    }
    messages = create_df(
        spark,
        {"msg_value": "binary"},
        [(value.encode(),) for value in expected_reasons],
    )
    assert (
        dict(
            collect_sorted_tuples(
                decode_messages(messages), col("msg_value").cast("string"), "reason"
            )
        )
        == expected_reasons
    )
    assert collect_sorted_tuples(size_stats(decode_valid_documents(messages))) == [
        (3, 0, 3, 5, 5 / 3)
    ]
    assert collect_sorted_tuples(
        size_stats(decode_valid_documents(messages), "domain"), "domain", "doc_count"
    ) == [("7", 1), ("a", 2)]


def test_message_encoding_round_trip(spark):
    documents = [
        ("nhà phố", "a_b.txt", '\N{BOM}"tỷ"\\\n\x00😀', None),
        ("", "", "", ""),
    ]
    encoded = encode_messages(create_df(spark, schemas.DOCUMENT, documents))
    assert collect_sorted_tuples(
        decode_valid_documents(encoded), *schemas.DOCUMENT
    ) == sorted(documents)
    key, value = collect_sorted_tuples(encoded)[1]
    assert key == "nhà phố_a_b.txt".encode()
    assert "tỷ".encode() in value and "😀".encode() in value
    assert json.loads(value) == dict(zip(schemas.DOCUMENT, documents[0]))


def test_non_string_fields_preserve_numeric_precision(spark):
    values = [
        "2500000000.5",
        "0.12345678901234567890123",
        "1e999",
        "-7",
        '{"n 1":[1.50,"s\\"2.5",null,true]}',
    ]
    texts = [f'{{"content": {value} ,"filename":"1.5"}}' for value in values]
    decoded = decode_messages(
        create_df(spark, {"msg_value": "binary"}, [(text.encode(),) for text in texts])
    )
    assert collect_sorted_tuples(decoded, "content", "filename") == [
        (value, "1.5") for value in sorted(values)
    ]


def test_typed_parsing_agrees_with_is_json_on_object_validity(spark):
    fragments = [
        '"a"',
        '"\\""',
        "\\",
        '"',
        ":",
        ",",
        "1",
        "01",
        "-",
        "1.5e3",
        ".",
        "{",
        "}",
        "[",
        "]",
        " ",
        "true",
    ]
    rng = random.Random(3)
    bodies = ("".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(9000))
    texts = {rng.choice(["{", '{"k":']) + body + "}" for body in bodies}
    texts.add('{"long":"' + '\\"' * 200_000 + '","n":[' + "1," * 200_000 + "1]}")
    parsed = with_typed_members(
        create_df(spark, {"text": "string"}, zip(texts)), "members", col("text")
    )
    outcome_counts = Counter(
        collect_sorted_tuples(parsed, isnotnull("members"), is_json(col("text")))
    )
    assert (
        set(outcome_counts) == {(True, True), (False, False)}
        and outcome_counts[True, True] > 20
    )


def test_validation_plan_has_one_primary_and_one_fallback_parse(spark, data_root):
    plan = physical_plan(
        decode_valid_documents(
            read_table(spark, data_root / "sf0.001", "topic_messages")
        )
    )
    assert (
        plan.count("from_json(ArrayType(StructType")
        == plan.count("from_json(ArrayType(MapType")
        == 1
    )


def test_literal_filters_are_pushed_down(spark, data_root):
    chunks = read_table(spark, data_root / "sf0.001", "indexed_chunks").drop(
        "embedding"
    )
    filtered = chunks.where(passes_filters("quận 9", 5e9))
    assert "EqualTo(location,quận 9)" in physical_plan(
        filtered
    ) and "LessThanOrEqual(price" in physical_plan(filtered)
    question = {"q_location": "quận 9", "max_price": 5e9}
    assert records(filtered) == [
        chunk for chunk in records(chunks) if brute_force.passes(question, chunk)
    ]
    assert chunks.where(passes_filters("", 0)).count() == chunks.count()


def test_context_shows_hits_in_rank_order(spark):
    hit = {"question_id": 1, "doc_path": "p"}
    rows = [
        hit | {"rank": 2, "source": "b.txt", "chunk_text": "{rank} 50%"},
        hit
        | {
            "rank": 1,
            "source": "a.txt",
            "chunk_text": "first",
            "location": "quận 9",
            "price": 2.5e9,
            "area": 70,
        },
    ]
    hits = create_df(
        spark, {"question_id": "int", "rank": "int", **schemas.CHUNK}, rows
    )
    assert build_contexts(hits).first()["context"] == (
        "\n[Document 1]\nSource: a.txt\nLocation: quận 9\nPrice: 2500000000.0\nArea: 70\n\nContent:\nfirst\n\n"
        "\n[Document 2]\nSource: b.txt\nLocation: None\nPrice: None\nArea: None\n\nContent:\n{rank} 50%\n"
    )


def test_prompt_values_are_substituted_literally(spark):
    def render(question):
        return prompt_text(
            "{other} {question}|{context}|{question}", question, lit("{question}")
        )

    assert evaluate(spark, render, ["{context} $1", None]) == [
        "{other} {context} $1|{question}|{context} $1",
        "{other} |{question}|",
    ]
    assert ADVISER_PROMPT.endswith(PROMPT_TEMPLATE)
    with pytest.raises(ValueError, match="context"):
        prompt_text("{question}", lit(""), lit(""))
