SELECT target, word, count(*) AS occurrences, count(DISTINCT id) AS articles
FROM article_words
WHERE target BETWEEN 0 AND 3
GROUP BY ALL
