SELECT target, term, occurrences, len(members) AS variants
FROM folded_entries
WHERE term NOT LIKE '% %'
