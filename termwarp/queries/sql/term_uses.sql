-- How often each labelled training text and each test text uses a term.
SELECT corpus, split, id, term, count(*) AS uses
FROM (SELECT *, unnest(terms) AS term FROM text_terms WHERE split = 'test' OR label IS NOT NULL)
GROUP BY ALL
