SELECT term, documents, occurrences, mean_count FROM review_vocabulary
