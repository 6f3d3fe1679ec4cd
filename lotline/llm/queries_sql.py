"""Reference DuckDB SQL for the exactly specified columns of the corpus queries. Tests validate the queries against it."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_TERMS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
_WORD = r"'[^\x20\x09-\x0D]+'"

LICENSE_PHRASES = f"""
WITH split AS (SELECT doc_id, {_TERMS} AS words FROM documents),
places AS (
    SELECT doc_id, label,
           unnest(list_filter(range(len(words)), lambda i: words[i + 1 : i + len(phrase)] = phrase)) AS word
    FROM split, (VALUES (['under', 'the', 'mit', 'license'], 'mit'),
                        (['apache', 'license', 'version', '2'], 'apache-2'),
                        (['cc', 'by', 'nc'], 'cc-by-nc')) phrases(phrase, label))
SELECT doc_id, len(any_value(words)) AS n_words, count(word) AS n_base, min(word) AS first_word, max(word) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""

QUALITY_MEASURES = f"""
WITH split AS (
    SELECT doc_id, text, regexp_extract_all(text, {_WORD}) AS words,
           list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, {_WORD})) AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)),
runs AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS place,
           unnest(list_transform(range(len(words) - 2), lambda i: words[i + 1 : i + 3])) AS run
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM runs QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(3) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(text) - length(regexp_replace(text, {_WORD}, '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS run
    FROM items WHERE width > 0),
split AS (SELECT doc_id, {_TERMS} AS words FROM documents),
runs AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS place,
           unnest(list_transform(range(len(words) - width + 1), lambda i: words[i + 1 : i + width])) AS run
    FROM split, (SELECT DISTINCT width FROM items WHERE width > 0)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS hit, count(DISTINCT item) AS found,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(run))) AS word
          FROM runs JOIN windows USING (run))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""
