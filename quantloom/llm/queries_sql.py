"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_VERDICTS_SQL = """
WITH rules(host, path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT p.page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed p LEFT JOIN LATERAL (
    SELECT r.host || r.path AS rule, r.verdict FROM rules r
    WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
    ORDER BY length(r.host || r.path) DESC, length(r.host) DESC LIMIT 1
) best ON true
"""

# Brute-force ground truth for measuring the recall of the approximate search.
EXACT_NEIGHBOURS_SQL = """
SELECT query.vec_id AS query_id, other.vec_id,
       list_distance(query.embedding::DOUBLE[], other.embedding::DOUBLE[]) AS score
FROM embeddings query JOIN embeddings other ON query.vec_id <> other.vec_id
WHERE query.vec_id % 100 = 0
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY score, other.vec_id) <= 10
"""

JACCARD_GROUPS_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents)
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared FROM shingles x JOIN shingles y USING (shingle)
        WHERE x.doc_id <> y.doc_id GROUP BY ALL
    ) JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

SOURCE_DIVERGENCES_SQL = rf"""
WITH texts AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), uses AS (
    SELECT doc, lang, source, unnest(terms) AS term FROM texts
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM (SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30)
    JOIN sources USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p FROM counts
), usual AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 5) // sum(sum(n) + 5) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0)::BIGINT AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares JOIN usual USING (lang, term) WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""
