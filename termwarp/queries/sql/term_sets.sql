-- Each text's vocabulary terms; reviews keep those that reach their mean count.
WITH kept AS (
    SELECT corpus, split, id, list(term ORDER BY term) AS terms
    FROM term_uses JOIN vocabularies USING (corpus, term)
    WHERE corpus = 'news' OR uses * texts >= occurrences
    GROUP BY ALL
)
SELECT corpus, split, id, label, coalesce(terms, []) AS terms
FROM corpus_texts LEFT JOIN kept USING (corpus, split, id)
WHERE split = 'test' OR label IS NOT NULL
