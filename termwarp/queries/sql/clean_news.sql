SELECT split, id, terms FROM text_terms WHERE corpus = 'news'
