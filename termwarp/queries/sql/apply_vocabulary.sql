SELECT id, term, uses AS occurrences
FROM term_uses JOIN vocabularies USING (corpus, term)
WHERE corpus = 'news' AND split = 'test'
