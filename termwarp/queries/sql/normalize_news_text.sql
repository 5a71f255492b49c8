SELECT split, id, text FROM normalized_texts WHERE corpus = 'news'
