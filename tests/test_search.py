import numpy as np
import pytest
from pyspark.sql.functions import col, md5, when

from lotline import schemas
from lotline.jobs import imputation
from lotline.jobs.cell_index import StaleIndexError, build_cell_index, open_cell_index
from lotline.jobs.imputation import (
    DistrictModel,
    PriceModel,
    estimate_prices,
    infer_districts,
)
from lotline.operators import comparables, search
from lotline.operators.approx_search import recall_by_filter
from lotline.operators.cells import cluster
from lotline.operators.scoring import Search
from lotline.plans import retrieval, retrieval_sql
from lotline.plans.inputs import (
    INPUT_VECTOR_SPACE,
    load_input_chunks,
    load_input_collection,
)
from lotline.sources.collection import Collection, CollectionSnapshot
from lotline.sources.tables import read_table, table_path
from tests import awkward_tables, brute_force
from tests.support import (
    assert_same_rows,
    create_df,
    group_by_key,
    input_records,
    physical_plan,
    records,
    count_scanned_rows,
    run_sql,
    collect_sorted_tuples,
)


def chunk(path, embedding, location=None, price=None):
    return {
        "doc_path": path,
        "chunk_id": 0,
        "location": location,
        "price": price,
        "embedding": embedding,
    }


def pad_vector(*values):
    return [*values, *[0.0] * (64 - len(values))]


def test_filters_apply_before_top_k_limit(spark):
    chunks = [
        chunk("b", [2, 0]),
        chunk("a", [1, 0], "quận 1", 5e9),
        chunk("c", [4, 3], "quận 9", 3e9),
        chunk("d", [3, 4], "quận 9", 2e9),
        chunk("e", [0, 0], "quận 9", 1e9),
    ]
    cases = [
        (None, None, "ab"),
        ("quận 9", None, "cd"),
        (None, 3e9, "cd"),
        ("quận 9", 2e9, "d"),
        ("", 0.0, "ab"),
    ]
    cases += [("Quận 9", None, ""), (None, -1.0, ""), (None, float("nan"), "")]
    questions = create_df(
        spark,
        schemas.QUESTION,
        [(n, "", *filters, [1, 0]) for n, (*filters, _) in enumerate(cases)],
    )
    scores = {"a": 1.0, "b": 1.0, "c": 0.8, "d": 0.6}
    expected = [
        (n, rank, path, 0, scores[path])
        for n, case in enumerate(cases)
        for rank, path in enumerate(case[2], 1)
    ]
    chunks_df = create_df(spark, schemas.CHUNK, chunks)
    assert (
        collect_sorted_tuples(
            search.find_nearest_chunks(
                questions, chunks_df, 2, Search(2, filtered=True)
            )
        )
        == expected
    )
    single_question_hits = search.find_nearest_chunks(
        questions.where("question_id = 3"), chunks_df, 2, Search(2, filtered=True)
    )
    assert collect_sorted_tuples(single_question_hits) == [(3, 1, "d", 0, 0.6)]


def test_scores_round_half_away_from_zero(spark):
    """The cosine similarities are +/-1/128 = +/-0.0078125, exact ties when rounding to six decimal places."""
    questions = create_df(spark, schemas.QUESTION, [(1, "", None, None, pad_vector(1))])
    chunks = create_df(
        spark,
        schemas.CHUNK,
        [chunk(str(sign), pad_vector(sign, 127, 15, 5, 2)) for sign in (1, -1)],
    )
    assert collect_sorted_tuples(
        search.find_nearest_chunks(questions, chunks, 64), "score"
    ) == [(-0.007813,), (0.007813,)]


def test_small_question_batch_prunes_text_column_and_pushes_down_filters(
    spark, data_root
):
    questions = create_df(
        spark, schemas.QUESTION, [(1, "", "quận 9", 3e9, pad_vector(1))]
    )
    chunks = read_table(spark, data_root / "sf0.001", "indexed_chunks")
    plan = physical_plan(
        search.find_nearest_chunks(questions, chunks, 64, Search(filtered=True))
    )
    assert "EqualTo(location,quận 9)" in plan and "LessThanOrEqual(price" in plan
    assert (
        "chunk_text" not in plan and "Join" not in plan and "WindowGroupLimit" in plan
    )


def test_text_lookup_for_few_hits_scans_only_matching_files(spark, tmp_path):
    """All ten files span the same range of paths, so min/max statistics cannot prune any of them."""
    chunks = spark.range(0, 20_000, numPartitions=10).selectExpr(
        """concat(md5(string(id)), " it's\\\\ ở ${x}") as doc_path""",
        *("0 as chunk_id", "string(id) as chunk_text", "'' as source"),
        *("string(null) as location", "double(null) as price", "bigint(null) as area"),
        "concat(array(float(1)), array_repeat(float(id >= 30), 63)) as embedding",
    )
    (collection := Collection(str(tmp_path))).save(chunks, INPUT_VECTOR_SPACE)
    question = create_df(spark, schemas.QUESTION, [(1, "", None, None, pad_vector(1))])
    hits = search.find_nearest_chunks(
        question, collection.open(spark).chunks, 64, Search(30), ["chunk_text"]
    )
    assert count_scanned_rows(hits, "chunk_text") == 2000
    assert sorted(
        int(text) for (text,) in collect_sorted_tuples(hits, "chunk_text")
    ) == list(range(30))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (retrieval.filtered_top_k, retrieval_sql.FILTERED_NEAREST_CHUNKS),
        (retrieval.top_k_listings, retrieval_sql.NEAREST_LISTINGS),
        (retrieval.assemble_context, retrieval_sql.CONTEXTS),
    ],
    ids=["filtered", "per document", "with text"],
)
def test_tiled_search_matches_reference_sql(
    spark, tmp_path, monkeypatch, query, statement
):
    awkward_tables.write_awkward(tmp_path)
    monkeypatch.setattr(search, "BROADCAST_QUESTIONS", 10)
    monkeypatch.setattr(search, "TILE_ROWS", 25)
    result = query(spark, str(tmp_path))
    assert "FlatMapCoGroupsInArrow" in physical_plan(
        result
    ) and "NestedLoopJoin" not in physical_plan(result)
    assert_same_rows(records(result), run_sql(str(tmp_path), statement))


def test_saved_cell_index_is_reused_until_collection_changes(
    spark, tmp_path, data_root
):
    data_dir = data_root / "sf0.1"
    config = Search(filtered=True)
    collection = load_input_collection(spark, data_dir)
    questions = read_table(spark, data_dir, "questions")
    with pytest.raises(FileNotFoundError):
        open_cell_index(collection.open(spark), str(tmp_path))
    index = build_cell_index(collection.open(spark), str(tmp_path))
    assert index.router.probing.probes < len(index.router.probing.centres) / 4
    reopened_index = open_cell_index(collection.open(spark), str(tmp_path))
    assert collect_sorted_tuples(
        reopened_index.search(questions, config)
    ) == collect_sorted_tuples(index.search(questions, config))
    collection.adopt(
        spark, table_path(data_root / "sf0.01", "indexed_chunks"), INPUT_VECTOR_SPACE
    )
    with pytest.raises(StaleIndexError):
        open_cell_index(collection.open(spark), str(tmp_path))


def test_filtered_search_probes_only_cells_with_matching_chunks(
    spark, tmp_path, data_root
):
    data_dir = data_root / "sf0.1"
    config = Search(filtered=True)
    questions = read_table(spark, data_dir, "questions")
    index = build_cell_index(load_input_chunks(spark, data_dir), str(tmp_path))
    rows_by_cell = group_by_key(
        records(index.cells.select("cell", "location", "price")), "cell"
    )
    routed_questions = records(index.router.route(questions, config))
    match_counts = [
        [
            sum(brute_force.passes(question, row) for row in rows_by_cell[cell])
            for cell in question["cells"]
        ]
        for question in routed_questions
    ]
    assert [] in match_counts and all(all(counts) for counts in match_counts)
    assert sum(map(sum, match_counts)) < 0.1 * len(routed_questions) * sum(
        map(len, rows_by_cell.values())
    )
    recall = recall_by_filter(
        questions,
        retrieval.filtered_top_k(spark, data_dir),
        index.search(questions, config),
    )
    assert min(collect_sorted_tuples(recall, "recall")) >= (0.9,)


def test_approx_similar_listings_maintains_recall_at_scale(spark, data_root):
    data_dir = data_root / "sf0.1"
    valid_chunks = [
        row
        for row in input_records(data_dir, "indexed_chunks")
        if brute_force.is_usable(row["embedding"])
    ]
    result = records(retrieval.approx_similar_listings(spark, data_dir))
    brute_force.assert_neighbour_recall(
        result, brute_force.first_chunk_per_listing(valid_chunks)
    )


@pytest.mark.parametrize("count", [1, 3])
def test_similar_listings_returns_all_pairs_for_small_input(spark, count):
    chunks = create_df(
        spark,
        schemas.CHUNK,
        [chunk(str(i), pad_vector(1, i % 2)) for i in range(count)],
    )
    assert comparables.find_similar_listings(chunks, 64).count() == count * (count - 1)


@pytest.mark.parametrize(("rare", "cells"), [(0, 1), (2, 3), (3, 4), (9, 4)])
def test_clustering_assigns_cells_to_rare_directions_in_skewed_data(spark, rare, cells):
    vectors = [pad_vector(1 + i % 3) for i in range(6000)] + np.eye(64)[
        1 : rare + 1
    ].tolist()
    chunks = create_df(
        spark,
        schemas.CHUNK,
        [chunk(str(i), vector) for i, vector in enumerate(vectors)],
    )
    assert collect_sorted_tuples(
        cluster(chunks, 4).members.select("cell").distinct()
    ) == list(zip(range(cells)))


def test_clustering_is_independent_of_partitioning(spark, data_root):
    chunks = search.usable(
        read_table(spark, data_root / "sf0.01", "indexed_chunks"), 64
    )
    results = [
        cluster(df, 3).members.drop("embedding")
        for df in (chunks, chunks.repartition(5, "price"))
    ]
    assert collect_sorted_tuples(results[0]) == collect_sorted_tuples(results[1])


def test_saved_price_model_reproduces_estimates_without_test_leakage(
    spark, tmp_path, data_root
):
    collection = load_input_chunks(spark, data_root / "sf0.01")
    original = estimate_prices(collection, str(tmp_path))
    assert original.errors["model"] < original.errors["baseline"]
    is_test = md5("doc_path") < "3"
    inflated_df = collection.chunks.withColumn(
        "price", col("price") * when(is_test, 1000).otherwise(1)
    )
    estimate_prices(
        CollectionSnapshot(inflated_df.repartition(4), INPUT_VECTOR_SPACE),
        str(tmp_path),
    )
    predictions = PriceModel.load(spark, str(tmp_path)).apply(
        original.listings.drop("estimated_price", "price")
    )
    assert collect_sorted_tuples(
        predictions, "doc_path", "estimated_price"
    ) == collect_sorted_tuples(original.listings, "doc_path", "estimated_price")


def test_saved_district_model_reproduces_predictions(spark, tmp_path, data_root):
    original = infer_districts(
        load_input_chunks(spark, data_root / "sf0.01"), str(tmp_path)
    )
    assert original.errors["model"] < original.errors["baseline"] / 2
    predictions = DistrictModel.load(spark, str(tmp_path)).apply(
        original.listings.select("doc_path", "embedding")
    )
    assert collect_sorted_tuples(
        predictions, "doc_path", "predicted_district"
    ) == collect_sorted_tuples(original.listings, "doc_path", "predicted_district")


def test_district_model_scales_to_thousands_of_classes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(imputation, "DISTRICTS_PER_PASS", 1000)
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(2500, 64)), 4, axis=0) + 0.1 * rng.normal(
        size=(10_000, 64)
    )
    rows = [
        chunk(str(i), vector, f"quận {i // 4}")
        for i, vector in enumerate(vectors.tolist())
    ]
    create_df(spark, schemas.CHUNK, rows).write.parquet(
        table_path(tmp_path, "indexed_chunks")
    )
    errors = infer_districts(
        load_input_chunks(spark, tmp_path), str(tmp_path / "model")
    ).errors
    assert errors["model"] < 0.02 and errors["baseline"] > 0.99


def test_price_model_learns_price_level_per_district(spark, tmp_path):
    district_prices = {"quận 1": 9e9, "quận 33": 1e9, f"quận {2**40 + 1}": 3e9}
    rows = [
        chunk(f"{district}/{i}", None, district, price)
        for district, price in district_prices.items()
        for i in range(100)
    ]
    listings = estimate_prices(
        CollectionSnapshot(create_df(spark, schemas.CHUNK, rows), INPUT_VECTOR_SPACE),
        str(tmp_path),
    ).listings
    assert dict(
        collect_sorted_tuples(listings, "location", "estimated_price")
    ) == pytest.approx(district_prices, rel=0.1)


def test_models_handle_single_row_and_empty_training_sets(spark, tmp_path):
    """Path "b" falls in the training split and path "a" in the test split."""
    all_rows = [
        chunk("b", pad_vector(1), "quận 3000000000", 2e9),
        chunk("a", pad_vector(0, 1), "quận 1", 5e9),
    ]
    for rows, price, district in [
        (all_rows, 2e9, 3_000_000_000),
        (all_rows[1:], None, None),
    ]:
        collection = CollectionSnapshot(
            create_df(spark, schemas.CHUNK, rows), INPUT_VECTOR_SPACE
        )
        assert set(
            collect_sorted_tuples(
                estimate_prices(collection, str(tmp_path)).listings, "estimated_price"
            )
        ) == {(price,)}
        assert set(
            collect_sorted_tuples(
                infer_districts(collection, str(tmp_path)).listings,
                "predicted_district",
            )
        ) == {(district,)}
