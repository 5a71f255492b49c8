SELECT target, term, occurrences,
    occurrences::DOUBLE / max(occurrences) OVER (PARTITION BY target) AS weight,
    row_number() OVER (PARTITION BY target ORDER BY occurrences DESC, term)::INT AS rank
FROM fold_term_variants
QUALIFY rank <= 200
