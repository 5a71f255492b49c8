SELECT split, id, label AS target, terms FROM term_sets WHERE corpus = 'news'
