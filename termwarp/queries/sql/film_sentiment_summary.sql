WITH opinions AS (
    SELECT film_id, true AS is_given, sentiment FROM reviews_train WHERE sentiment IN (0, 1)
    UNION ALL
    SELECT film_id, false, sentiment FROM reviews_test JOIN classify_sentiment USING (id)
)
SELECT film_id,
    count(*) FILTER (is_given) AS labelled,
    count(*) FILTER (is_given AND sentiment = 1) AS labelled_positive,
    count(*) FILTER (NOT is_given) AS predicted,
    count(*) FILTER (NOT is_given AND sentiment = 1) AS predicted_positive,
    (labelled_positive + predicted_positive)::DOUBLE / count(*) AS positive_share
FROM opinions
GROUP BY film_id
