-- The terms within each corpus's frequency bounds.
WITH sizes AS (SELECT corpus, count(label) AS texts FROM corpus_texts GROUP BY corpus)
SELECT corpus, term, texts, count(*) AS documents, sum(uses)::BIGINT AS occurrences,
    (row_number() OVER (PARTITION BY corpus ORDER BY term) - 1)::INT AS term_index
FROM term_uses JOIN sizes USING (corpus)
WHERE split = 'train'
GROUP BY corpus, term, texts
HAVING if(corpus = 'news', count(*) >= 70 AND 5 * count(*) <= 4 * texts, count(*) >= 200)
