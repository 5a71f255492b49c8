-- Porter's steps. A y that acts as a consonant is written Y until the end. A base has measure 1 or
-- more if a consonant follows a vowel in it, and 2 or more if that happens twice.
WITH marked AS (
    SELECT DISTINCT word, replace(regexp_replace(word, '(^|[aeiou])y', '\1Y', 'g'), 'yy', 'yY') AS w
    FROM token_words
),
plural AS (
    SELECT word, if(w LIKE '%ss', w, regexp_replace(w, '(?:(ss|i)es|s)$', '\1')) AS w FROM marked
),
inflection AS (
    SELECT word,
        CASE
            WHEN w LIKE '%eed' THEN if(regexp_matches(w[:-4], '[aeiouy][^aeiouy]'), w[:-2], w)
            WHEN base = w OR NOT regexp_matches(base, '[aeiouy]') THEN w
            WHEN regexp_matches(base, '(at|bl|iz|^[^aeiouy]+[aeiouy][^aeiouywxY])$')
                THEN base || 'e'
            WHEN lower(base[-1]) = lower(base[-2]) AND regexp_matches(base, '[^aeiouylsz]$')
                THEN base[:-2]
            ELSE base
        END AS w
    FROM (SELECT *, regexp_replace(w, '(ed|ing)$', '') AS base FROM plural)
),
final_y AS (
    SELECT word, regexp_replace(w, '([aeiouy].*)[yY]$', '\1i') AS w FROM inflection
),
double_suffix AS (
    SELECT word,
        if(
            suffix != '' AND regexp_matches(w[:-length(suffix) - 1], '[aeiouy][^aeiouy]'),
            w[:-length(suffix) - 1] || rules[suffix],
            w
        ) AS w
    FROM (
        SELECT *,
            MAP {
                'ational': 'ate', 'tional': 'tion', 'enci': 'ence', 'anci': 'ance', 'izer': 'ize',
                'abli': 'able', 'alli': 'al', 'entli': 'ent', 'eli': 'e', 'ousli': 'ous',
                'ization': 'ize', 'ation': 'ate', 'ator': 'ate', 'alism': 'al', 'iveness': 'ive',
                'fulness': 'ful', 'ousness': 'ous', 'aliti': 'al', 'iviti': 'ive', 'biliti': 'ble'
            } AS rules,
            coalesce(list_filter(map_keys(rules), lambda s: ends_with(w, s))[1], '') AS suffix
        FROM final_y
    )
),
derived_suffix AS (
    SELECT word,
        if(
            regexp_matches(base, '[aeiouy][^aeiouy]'),
            regexp_replace(w, '(?:(ic)(?:ate|iti|al)|(al)ize|ative|ful|ness)$', '\1\2'),
            w
        ) AS w
    FROM (
        SELECT *, regexp_replace(w, '(icate|ative|alize|iciti|ical|ful|ness)$', '') AS base
        FROM double_suffix
    )
),
final_suffix AS (
    SELECT word, if(regexp_matches(base, '([aeiouy][^aeiouy].*){2}'), base, w) AS w
    FROM (
        SELECT *,
            regexp_replace(
                w,
                '(?:al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|([st])ion|ou|ism|ate|iti|ous|'
                    || 'ive|ize)$',
                '\1'
            ) AS base
        FROM derived_suffix
    )
),
final_e AS (
    SELECT word,
        if(
            regexp_matches(w, '[aeiouy][^aeiouy].*e$')
                AND NOT regexp_matches(w, '^[^aeiouy]+[aeiouy][^aeiouywxY]e$'),
            w[:-2],
            w
        ) AS w
    FROM final_suffix
)
SELECT word,
    CASE
        WHEN length(word) <= 2 THEN word
        WHEN w LIKE '%ll' AND regexp_matches(w, '([aeiouy][^aeiouy].*){2}')
            THEN replace(w[:-2], 'Y', 'y')
        ELSE replace(w, 'Y', 'y')
    END AS stem
FROM final_e
