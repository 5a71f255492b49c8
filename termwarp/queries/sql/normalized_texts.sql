-- Lower case and single spaces; articles also lose their digits.
SELECT * REPLACE (
    trim(
        regexp_replace(
            lower(if(corpus = 'news', regexp_replace(text, '\p{Nd}', '', 'g'), text)),
            '[\t-\r\x{85}\pZ]+', ' ', 'g'
        ),
        ' '
    ) AS text
)
FROM corpus_texts
