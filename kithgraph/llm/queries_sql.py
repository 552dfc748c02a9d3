"""DuckDB SQL reference queries for some of the text jobs. They require unique document ids."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_SEPARATED_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
)

BENCHMARK_OVERLAP = f"""
WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (
    SELECT item_id, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 10) AS width FROM benchmark
), wanted AS (
    SELECT coalesce(item_id::VARCHAR, '') AS item, width,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM items WHERE width > 0
), offered AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place,
           unnest([words[n:n + width - 1] FOR n IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM wanted)
), hit_words AS (
    SELECT doc_id, item, unnest(range(place, place + width)) AS word
    FROM offered JOIN wanted USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, listed IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WHITESPACE_SEPARATED_WORDS} AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 4], ' ')
        FOR n IN range(1, if(len(words) = 0, 1, greatest(len(words) - 3, 2)))
    ]) AS shingles
    FROM texts
), postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached (doc_id, reaches) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT doc_id, other FROM reached JOIN links ON reaches = one
)
SELECT doc_id, len(shingles) AS n_shingles, min(reaches) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY ALL
"""
