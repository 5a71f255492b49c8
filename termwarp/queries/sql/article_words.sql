-- The cloud words of the stored articles. Stop words are dropped but keep their place.
WITH listed AS (
    SELECT id, target, publisher_id,
        regexp_extract_all(concat(title, content), '[\pL\pN_][\pL\pN_'']*')
            .list_transform(lambda w: regexp_replace(w, '''[sS]$', ''))
            .list_filter(lambda w: NOT regexp_full_match(w, '\p{Nd}+')) AS words
    FROM news_train
),
numbered AS (
    SELECT * EXCLUDE (words), generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM listed
)
SELECT *
FROM numbered
WHERE lower(word) NOT IN (SELECT lower(s.word) FROM stop_words s)
    -- Words that are frequent in all news.
    AND lower(word) NOT IN (
        'said', 'one', 'two', 'u', 'also', 'say', 'would', 'year', 'may', 'even', 'well',
        'however', 'says', 'still'
    )
