WITH counted AS (
    SELECT date_trunc('week', make_timestamp(epoch_us(published_at)))::DATE AS week_start, w.target,
        lower(word) AS word, count(*) AS occurrences
    FROM article_words w JOIN news_train USING (id)
    WHERE w.target BETWEEN 0 AND 3 AND published_at IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY week_start, target ORDER BY occurrences DESC, word)::INT AS rank
FROM counted
QUALIFY rank <= 200
