"""Shared DuckDB SQL fragments. Constants define subqueries and clauses; functions build expressions."""

_WHITESPACE_PATTERN = r"[\s\v\x{85}\pZ]*"


def normalize_newlines(text: str) -> str:
    return f"replace(replace({text}, chr(13) || chr(10), chr(10)), chr(13), chr(10))"


def valid_json(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text} END)"


def json_string_at(json: str, path: str) -> str:
    return f"(CASE WHEN json_type({json}, '{path}') = 'VARCHAR' THEN json_extract_string({json}, '{path}') END)"


def extract_metadata(text: str) -> str:
    return rf"""
        (nullif(regexp_extract(lower({text}), '(\d+(\.\d+)?){_WHITESPACE_PATTERN}tỷ', 1), '') || 'e9')::DOUBLE AS price,
        try_cast(regexp_extract(lower({text}), '(\d+){_WHITESPACE_PATTERN}m2', 1) AS BIGINT) AS area,
        nullif(regexp_extract(lower({text}), 'quận{_WHITESPACE_PATTERN}\d+'), '') AS location"""


def token_count_embedding(text: str) -> str:
    tokens = rf"regexp_extract_all(lower(coalesce({text}, '')), '[^\s\v\x{{85}}\pZ]+')"
    buckets = f"[('0x' || md5(word)[:8])::BIGINT % 64 FOR word IN {tokens}]"
    return f"[[len([b FOR b IN hit IF b = i])::FLOAT FOR i IN range(64)] FOR hit IN [{buckets}]][1]"


MATCHES_FILTERS = """
    (coalesce(q_location, '') = '' OR location = q_location) AND (coalesce(max_price, 0) = 0 OR price <= max_price)"""
NEWEST_FIRST = "msg_timestamp DESC, msg_partition DESC, msg_offset DESC"
SIZE_AGGREGATES = """
    min(length(content)) AS min_size, max(length(content)) AS max_size,
    sum(length(content))::BIGINT AS total_size, avg(length(content)) AS avg_size"""

DECODED_MESSAGES = f"""(
    SELECT *, json_extract_string(j, '$.domain') AS domain, json_extract_string(j, '$.filename') AS filename,
        json_extract_string(j, '$.content') AS content, json_extract_string(j, '$.file_path') AS file_path
    FROM (SELECT *, {valid_json("try(decode(msg_value))")} AS j FROM topic_messages))"""
IS_VALID_DOCUMENT = (
    "(domain IS NOT NULL AND filename IS NOT NULL AND content IS NOT NULL)"
)
DOCUMENTS = f"(SELECT * FROM {DECODED_MESSAGES} WHERE {IS_VALID_DOCUMENT})"
FILE_VERSIONS = f"(SELECT * FROM {DOCUMENTS} WHERE file_path IS NOT NULL)"

TREE_DOCUMENTS = f"""(
    SELECT file_path, coalesce(string_split(file_path, '/')[-2], '3') AS domain,
        string_split(file_path, '/')[-1] AS filename, {normalize_newlines("try(decode(content))")} AS content
    FROM text_files WHERE ends_with(file_path, '.txt'))"""
TREE_TEXTS = f"""(
    SELECT file_path AS doc_path, string_split(file_path, '/')[-1] AS source,
        {normalize_newlines("decode(content, 'ignore')")} AS text,
        octet_length(content) - strlen(decode(content, 'ignore')) AS dropped_bytes
    FROM text_files WHERE content IS NOT NULL AND contains(string_split(file_path, '/')[-1], '.'))"""
