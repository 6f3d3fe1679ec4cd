"""DuckDB reference queries for the results of ``lotline.plans.indexing`` that do not depend on chunking."""

from lotline.plans.common_sql import TREE_TEXTS, token_count_embedding

VECTOR_STATE = """CASE WHEN embedding IS NULL THEN 'missing' WHEN len(embedding) <> 64 THEN 'wrong_size'
    WHEN len([x FOR x IN embedding IF isfinite(x)]) < 64 THEN 'not_finite'
    WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'zero' ELSE 'usable' END"""

REPAIRED_TEXTS = f"SELECT * FROM {TREE_TEXTS}"

VECTOR_STATES = f"""
    SELECT {VECTOR_STATE} AS state, count(*) AS chunk_count, count(DISTINCT doc_path) AS doc_count
    FROM indexed_chunks GROUP BY 1"""

QUESTION_VECTORS = f"""
    SELECT question_id, {token_count_embedding("question")} AS embedding
    FROM (SELECT DISTINCT question_id, question FROM question_log)"""
