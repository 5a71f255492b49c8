SELECT test_id, train_id, shared_terms, union_terms, distance
FROM set_distances
WHERE corpus = 'news' AND shared_terms >= 1 AND 5 * shared_terms >= 3 * union_terms
