SELECT test_id, rank, train_id, distance, label AS sentiment
FROM set_distances
WHERE corpus = 'reviews' AND rank <= 15
