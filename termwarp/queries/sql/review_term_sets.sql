SELECT split, id, label AS sentiment, terms FROM term_sets WHERE corpus = 'reviews'
