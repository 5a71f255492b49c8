-- Sweeps the cost table by anti-diagonals. Entry i + 1 of a diagonal is its cell in row i.
WITH RECURSIVE pairs AS (
    SELECT id, x.points AS a, y.points AS b
    FROM parse_series x JOIN parse_series y USING (id)
    WHERE x.side = 'a' AND y.side = 'b'
),
sweep AS (
    SELECT id, a, b, 1 AS step, [0]::DOUBLE[] AS older, []::DOUBLE[] AS newer
    FROM pairs
    WHERE len(a) > 0 AND len(b) > 0
    UNION ALL
    SELECT id, a, b, step + 1, newer,
        list_transform(
            range(len(a) + 1),
            lambda i: if(
                i BETWEEN 1 AND step,
                abs(a[i] - b[step + 1 - i]) + least(older[i], newer[i], newer[i + 1]),
                NULL
            )
        )
    FROM sweep
    WHERE step < len(a) + len(b)
),
ends AS (SELECT id, newer[-1] AS distance FROM sweep WHERE step = len(a) + len(b))
SELECT id,
    CASE
        WHEN len(a) + len(b) = 0 THEN 0
        WHEN len(a) * len(b) = 0 THEN 'infinity'::DOUBLE
        ELSE distance
    END AS distance
FROM pairs LEFT JOIN ends USING (id)
