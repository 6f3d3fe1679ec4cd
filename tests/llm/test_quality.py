from lotline.llm.quality import clean_lines
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)
from tests.support import physical_plan, records, collect_sorted_tuples


def test_removes_low_quality_lines_and_rejects_heavily_filtered_documents(spark):
    # Synthetic web page boilerplate.
    boilerplate = [
        "Home | News | Sport | Shop",
        " Read More\r",
        "This site uses cookies.",
        "no end",
        "BUY!!! $$$ NOW!!! ###",
    ]
    first = random_text(1, 60)
    second = random_text(2, 60)
    texts = [
        "\n".join(
            [
                boilerplate[0],
                first,
                "",
                *boilerplate[1:],
                "Why?",
                second,
                boilerplate[0],
            ]
        ),
        f"{first}\n{second[:-1]}",
    ]
    cleaned_df = clean_lines(documents(spark, texts))
    actual = collect_sorted_tuples(
        cleaned_df,
        "doc_id",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "n_punctuation_lines",
        "clean_text",
    )
    assert actual == [(0, 2, 2, 2, f"{first}\nWhy?\n{second}"), (1, 0, 0, 1, first)]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "base_failed", "kept") == [
        (0, False, True),
        (1, False, False),
    ]


def test_quality_metrics(spark):
    texts = ["a b c d a b c", "a a a a", "é😀 <b> |\n \n \nx\nx\nx ", "A b c a b c"]
    actual = collect_sorted_tuples(clean_lines(documents(spark, texts)))
    assert [row[1:6] for row in actual] == [
        (7, 7, 0, 0, 6),
        (4, 4, 0, 0, 4),
        (5, 10, 3, 1, 0),
        (6, 6, 0, 0, 0),
    ]


def test_edge_case_rows(spark):
    rows = records(clean_lines(edge_case_documents(spark)))
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert {row["doc_id"] for row in rows if row["kept"]} == {4, 5, 7, None, -(2**63)}
    blank_rows = [row for row in rows if row["doc_id"] in (1, 2, 3)]
    assert {
        (row["n_words"], row["lost_share"], row["clean_text"]) for row in blank_rows
    } == {(0, 0, "")}
    assert records(clean_lines(edge_case_documents(spark).limit(0))) == []


def test_cleaning_plan_has_no_python_udf_or_shuffle(spark):
    plan = physical_plan(
        clean_lines(spark.range(9).selectExpr("id as doc_id", "string(id) as text"))
    )
    assert not any(name in plan for name in ("Python", "Pandas", "Arrow", "Exchange"))
