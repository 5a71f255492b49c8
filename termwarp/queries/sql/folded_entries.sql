-- Words and adjacent pairs per class, with case variants and plurals merged.
WITH entries AS (
    SELECT target, word AS entry FROM article_words
    UNION ALL
    SELECT a.target, a.word || ' ' || b.word
    FROM article_words a JOIN article_words b ON a.id = b.id AND a.place + 1 = b.place
),
counted AS (
    SELECT target, entry, count(*) AS n FROM entries WHERE target BETWEEN 0 AND 3 GROUP BY ALL
),
spellings AS (
    SELECT c.target, if(s.lowered IS NULL, entry, entry[:-2]) AS spelling, sum(n) AS n,
        list(lower(entry)) AS members
    FROM counted c
    LEFT JOIN (SELECT DISTINCT target, lower(entry) AS lowered FROM counted) s
        ON c.target = s.target AND lower(entry) = s.lowered || 's' AND s.lowered NOT LIKE '%s'
    GROUP BY ALL
)
SELECT target, first(spelling ORDER BY n DESC, spelling) AS term, sum(n)::BIGINT AS occurrences,
    flatten(list(members)) AS members
FROM spellings
GROUP BY target, lower(spelling)
