SELECT test_id, rank, train_id, distance, label AS target
FROM set_distances
WHERE corpus = 'news' AND rank <= 15
