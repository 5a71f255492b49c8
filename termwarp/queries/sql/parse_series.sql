WITH sides AS (
    SELECT id, unnest(['a', 'b']) AS side, unnest([series_a, series_b]) AS text FROM series_pairs
),
decoded AS (
    SELECT id, side,
        text.regexp_replace('-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?', '0', 'g')
            .regexp_replace('[ \t\n\r]', '', 'g')
            .regexp_full_match('\[(0(,0)*)?\]') AS is_list,
        TRY_CAST(regexp_extract_all(text, '[-+.0-9eE]+') AS DOUBLE[]) AS numbers,
        list_filter(numbers, lambda x: isfinite(x)) = numbers AS is_finite,
        if(is_list AND is_finite, numbers, NULL) AS points
    FROM sides
)
SELECT id, side,
    CASE WHEN points IS NULL THEN 'invalid' WHEN points = [] THEN 'empty' ELSE 'ok' END AS status,
    len(points)::INT AS n_points, points
FROM decoded
