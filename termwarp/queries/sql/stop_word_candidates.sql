WITH ranked AS (
    SELECT lower(term) AS word, occurrences,
        row_number() OVER (PARTITION BY target ORDER BY occurrences DESC, word)::INT AS rank
    FROM fold_term_variants
    QUALIFY rank <= 200
)
SELECT word, sum(occurrences)::BIGINT AS occurrences,
    min(rank) AS best_rank, max(rank) AS worst_rank
FROM ranked
GROUP BY word
HAVING count(*) = 4
