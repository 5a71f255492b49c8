-- The commonest label among each test text's 15 nearest neighbours.
WITH winners AS (
    SELECT corpus, test_id AS id, label AS predicted
    FROM set_distances
    WHERE rank <= 15
    GROUP BY corpus, test_id, label
    QUALIFY row_number() OVER (PARTITION BY corpus, test_id ORDER BY count(*) DESC, label) = 1
)
SELECT corpus, id, predicted
FROM corpus_texts LEFT JOIN winners USING (corpus, id)
WHERE split = 'test'
