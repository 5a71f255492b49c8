WITH words AS (
    SELECT *, sum(occurrences) OVER (PARTITION BY target) AS class_total
    FROM folded_entries
    WHERE term NOT LIKE '% %'
),
spelled AS (SELECT * EXCLUDE (members), unnest(list_distinct(members)) AS word FROM words),
pairs AS (
    SELECT p.target, p.term, p.occurrences AS k, [x.term, y.term] AS halves,
        x.occurrences AS a, y.occurrences AS b, x.class_total::DOUBLE AS n
    FROM folded_entries p
    JOIN spelled x ON x.target = p.target AND x.word = lower(split_part(p.term, ' ', 1))
    JOIN spelled y ON y.target = p.target AND y.word = lower(split_part(p.term, ' ', 2))
),
phrases AS (
    SELECT *
    FROM pairs
    WHERE n > a AND n > b AND 30 < 2 * (
        k * ln(greatest(k / a, 1e-10)) + (a - k) * ln(greatest(1 - k / a, 1e-10))
        + (b - k) * ln(greatest((b - k) / (n - a), 1e-10))
        + (n - a - b + k) * ln(greatest(1 - (b - k) / (n - a), 1e-10))
        - b * ln(greatest(b / n, 1e-10)) - (n - b) * ln(greatest(1 - b / n, 1e-10))
    )
),
net AS (
    SELECT target, term, sum(occurrences)::BIGINT AS occurrences
    FROM (
        SELECT target, term, occurrences FROM words
        UNION ALL SELECT target, term, k FROM phrases
        UNION ALL SELECT target, unnest(halves), -k FROM phrases
    )
    GROUP BY ALL
)
SELECT target, ['entertainment', 'technology', 'business', 'health'][target + 1] AS class_name,
    term, occurrences,
    occurrences::DOUBLE / max(occurrences) OVER (PARTITION BY target) AS weight,
    row_number() OVER (PARTITION BY target ORDER BY occurrences DESC, term)::INT AS rank
FROM net
WHERE occurrences > 0
QUALIFY rank <= 200
