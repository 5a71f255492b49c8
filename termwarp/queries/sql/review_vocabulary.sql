SELECT term, term_index, documents, occurrences, occurrences::DOUBLE / texts AS mean_count
FROM vocabularies
WHERE corpus = 'reviews'
