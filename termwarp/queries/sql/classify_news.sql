SELECT id, predicted FROM neighbor_votes WHERE corpus = 'news'
