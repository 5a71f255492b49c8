SELECT word, stem, count(*) AS occurrences
FROM token_words JOIN word_stems USING (word)
WHERE corpus = 'reviews' AND word != ''
GROUP BY ALL
