"""DuckDB SQL equivalents of the exact queries in ``lotline.plans.retrieval``, using brute-force scoring."""

from lotline.plans.common_sql import MATCHES_FILTERS, token_count_embedding
from lotline.plans.indexing_sql import VECTOR_STATE


def _scores_sql(
    condition: str = "true",
    questions: str = "questions",
    chunks: str = "indexed_chunks",
) -> str:
    return f"""(
        WITH q AS MATERIALIZED (SELECT * FROM {questions} WHERE {VECTOR_STATE} = 'usable'),
        c AS MATERIALIZED (SELECT * FROM {chunks} WHERE {VECTOR_STATE} = 'usable')
        SELECT question_id, doc_path, chunk_id,
            round(list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]), 6) AS score
        FROM q JOIN c ON {condition})"""


def _top_five_sql(scores: str) -> str:
    return f"""
        SELECT question_id,
            (row_number() OVER (PARTITION BY question_id ORDER BY score DESC, doc_path, chunk_id))::INT AS rank,
            doc_path, chunk_id, score
        FROM {scores} QUALIFY rank <= 5"""


def _contexts_sql(hits: str) -> str:
    return rf"""(
        SELECT question_id, count(*)::INT AS hit_count, list(doc_path ORDER BY rank) AS sources,
            string_agg(
                E'\n[Document ' || rank || E']\nSource: ' || source || E'\nLocation: ' || coalesce(location, 'None')
                    || E'\nPrice: ' || coalesce(printf('%.1f', price), 'None')
                    || E'\nArea: ' || coalesce(area::VARCHAR, 'None') || E'\n\nContent:\n' || chunk_text || E'\n',
                E'\n' ORDER BY rank) AS context
        FROM ({hits}) JOIN indexed_chunks USING (doc_path, chunk_id) GROUP BY question_id)"""


_PROMPT = r"""E'Câu hỏi:\n' || coalesce(question, '') || E'\n\n--- DỮ LIỆU ---\n' || context
    || E'\n----------------\n\nTrả lời:\n'"""


def _answers_sql(
    hits: str, fallback: str, detail_expr: str = "coalesce(hit_count, 0) AS hit_count"
) -> str:
    return f"""
        SELECT question_id, {detail_expr}, coalesce(md5({_PROMPT}), '{fallback}') AS answer
        FROM questions LEFT JOIN {_contexts_sql(hits)} USING (question_id)"""


NEAREST_CHUNKS = _top_five_sql(_scores_sql())

_FILTERED_HITS = _top_five_sql(_scores_sql(MATCHES_FILTERS))

FILTERED_NEAREST_CHUNKS = f"""
    SELECT question_id, rank, doc_path, chunk_id, location, price, score
    FROM ({_FILTERED_HITS}) JOIN indexed_chunks USING (doc_path, chunk_id)"""

NEAREST_LISTINGS = _top_five_sql(
    f"""(
    SELECT * FROM {_scores_sql()}
    QUALIFY row_number() OVER (PARTITION BY question_id, doc_path ORDER BY score DESC, chunk_id) = 1)"""
)

_REEMBEDDED_CHUNKS = f"(SELECT * REPLACE ({token_count_embedding('chunk_text')} AS embedding) FROM indexed_chunks)"
_REEMBEDDED_QUESTIONS = f"(SELECT * REPLACE ({token_count_embedding('question')} AS embedding) FROM questions)"

NEAREST_BY_TEXT = _top_five_sql(
    _scores_sql(MATCHES_FILTERS, _REEMBEDDED_QUESTIONS, _REEMBEDDED_CHUNKS)
)

CONTEXTS = (
    f"SELECT question_id, hit_count, context FROM {_contexts_sql(NEAREST_CHUNKS)}"
)

PROMPTS = f"SELECT question_id, {_PROMPT} AS prompt FROM questions JOIN {_contexts_sql(_FILTERED_HITS)} USING (question_id)"

ANSWERS = _answers_sql(NEAREST_CHUNKS, "Không tìm thấy dữ liệu")

FILTERED_ANSWERS = _answers_sql(_FILTERED_HITS, "Không tìm thấy dữ liệu phù hợp")

ANSWERS_WITH_SOURCES = _answers_sql(
    _FILTERED_HITS, "Không tìm thấy dữ liệu phù hợp", "coalesce(sources, []) AS sources"
)
