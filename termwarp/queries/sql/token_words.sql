-- One row per token that is kept, as a word without ASCII punctuation.
WITH numbered AS (
    SELECT corpus, split, id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token
    FROM text_tokens
)
SELECT corpus, split, id, place, regexp_replace(token, '[[:punct:]]', '', 'g') AS word
FROM numbered
WHERE corpus = 'reviews'
    OR (length(token) >= 3 AND token NOT IN (SELECT lower(s.word) FROM stop_words s))
