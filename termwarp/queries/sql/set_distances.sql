-- Every test set against every training set of its corpus, ranked by Jaccard distance.
WITH members AS (SELECT corpus, split, id, unnest(terms) AS term FROM term_sets),
shared AS (
    SELECT corpus, q.id AS test_id, t.id AS train_id, count(*) AS terms
    FROM members q JOIN members t USING (corpus, term)
    WHERE q.split = 'test' AND t.split = 'train'
    GROUP BY ALL
),
pairs AS (
    SELECT corpus, q.id AS test_id, t.id AS train_id, t.label, len(q.terms) + len(t.terms) AS sizes
    FROM term_sets q JOIN term_sets t USING (corpus)
    WHERE q.split = 'test' AND t.split = 'train'
)
SELECT corpus, test_id, train_id, label,
    coalesce(terms, 0)::INT AS shared_terms,
    (sizes - shared_terms)::INT AS union_terms,
    (union_terms - shared_terms)::DOUBLE / greatest(union_terms, 1) AS distance,
    row_number() OVER (PARTITION BY corpus, test_id ORDER BY distance, train_id)::INT AS rank
FROM pairs LEFT JOIN shared USING (corpus, test_id, train_id)
