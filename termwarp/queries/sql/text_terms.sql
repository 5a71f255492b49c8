-- The terms of every text, in order.
WITH listed AS (
    SELECT corpus, split, id,
        flatten(list(regexp_extract_all(stem, '[\pL\pN]{2,}') ORDER BY place)) AS terms
    FROM token_words JOIN word_stems USING (word)
    GROUP BY ALL
)
SELECT corpus, split, id, label, coalesce(terms, []) AS terms
FROM corpus_texts LEFT JOIN listed USING (corpus, split, id)
