SELECT term, term_index, documents FROM vocabularies WHERE corpus = 'news'
