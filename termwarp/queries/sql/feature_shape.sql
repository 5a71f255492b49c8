SELECT corpus, split, count(id) AS documents,
    (SELECT count(*) FROM vocabularies v WHERE v.corpus = matrices.corpus) AS terms,
    coalesce(sum(len(s.terms)), 0)::BIGINT AS entries,
    count(*) FILTER (len(s.terms) = 0) AS empty_documents
FROM (
    VALUES ('news', 'train'), ('news', 'test'), ('reviews', 'train'), ('reviews', 'test')
) matrices(corpus, split)
LEFT JOIN term_sets s USING (corpus, split)
GROUP BY corpus, split
