"""DuckDB equivalents of the queries that are fully expressible in SQL, run over table views."""

ARCHIVED_PAGES_SQL = r"""
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS size, sha256(coalesce(html, '')) AS digest
    FROM pages
),
originals AS (
    SELECT *, nullif(min(page_id) FILTER (size >= 100) OVER (PARTITION BY digest), page_id) AS first
    FROM payloads
)
SELECT
    page_id,
    size AS payload_bytes,
    digest AS payload_digest,
    if(first IS NULL, 'response', 'revisit') AS record_type,
    first AS refers_to,
    array_to_string(
        [
            if(unicode(letter) <= 32 OR unicode(letter) = 127, url_encode(letter), letter)
            FOR letter IN string_split(coalesce(nullif(url, ''), 'about:blank'), '')
        ],
        ''
    ) AS url,
    'ok' AS status
FROM originals
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE lowered AS (
    SELECT
        doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
shingles AS (
    SELECT doc_id, unnest(list_distinct(
        [array_to_string(words[n:n + 3], ' ') FOR n IN range(1, greatest(len(words) - 2, 2))]
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY ALL
),
pairs AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM pairs JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
),
reachable (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT
    doc_id,
    size AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes
"""

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON len(q.vector) = len(c.vector) AND q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT
    query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id,
    score
FROM scores
QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = r"""
WITH worded AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
verdicts AS (
    SELECT doc_id, part, concat(
        if(len(words) < 100, 'A', ''),
        if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')
    ) AS fails
    FROM worded
),
kinds AS (
    SELECT part, fails, count(*) AS n,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE quality = 1)) AS good,
        count(*) FILTER (doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1)) AS toxic
    FROM verdicts
    GROUP BY ALL
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest(range(1, 6))::INTEGER AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
fates AS (
    SELECT *, filter_order[step] AS letter,
        coalesce(list_min([s FOR s IN range(1, 6) IF contains(fails, filter_order[s])]), 6) AS gone
    FROM kinds, steps
),
counts AS (
    SELECT part, filter_order, step, letter,
        sum(if(gone > step, n, 0))::BIGINT AS kept,
        sum(if(gone = step, n, 0))::BIGINT AS removed,
        sum(if(gone < step AND contains(fails, letter), n, 0))::BIGINT AS redundant,
        sum(if(fails = letter, n, 0))::BIGINT AS unique_fails,
        sum(if(gone = step, good, 0))::BIGINT AS good_lost,
        sum(if(gone = step, toxic, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
    letter AS "filter"
FROM counts
"""

SOURCE_DIVERGENCES_SQL = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT doc_id, lang, source,
        unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT lang, term,
        1 + 1000000000::HUGEINT * (count(*) + 5) // sum(count(*) + 5) OVER (PARTITION BY lang) AS q
    FROM uses
    GROUP BY lang, term
    HAVING count(DISTINCT doc_id) >= 30
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, count(doc_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
),
pairs AS (
    SELECT lang, a.source, b.source AS item
    FROM sources a JOIN sources b USING (lang)
    WHERE a.source != b.source
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM pairs LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""
