SELECT split, id, tokens FROM text_tokens WHERE corpus = 'reviews'
