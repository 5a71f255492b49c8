SELECT publisher_id, word, occurrences,
    occurrences::DOUBLE / max(occurrences) OVER (PARTITION BY publisher_id) AS weight,
    row_number() OVER (PARTITION BY publisher_id ORDER BY occurrences DESC, word)::INT AS rank
FROM (
    SELECT publisher_id, lower(word) AS word, count(*) AS occurrences
    FROM article_words
    WHERE publisher_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY rank <= 200
