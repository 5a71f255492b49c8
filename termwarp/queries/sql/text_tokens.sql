-- Each rule puts spaces around what it splits off.
SELECT * EXCLUDE (text),
    (' ' || text || ' ')
        .regexp_replace('\.\.\.|--|[][(){}<>"`“”‘’«»;@#$%&?!*,:]', ' \0 ', 'g')
        .regexp_replace(' ([,:]) ([0-9])', '\1\2', 'g')
        .replace(' ', '  ')
        .replace(' ''', ' ''  ')
        .replace(''' ', '  '' ')
        .regexp_replace(' ([^ .]+)\. ', ' \1  . ', 'g')
        .regexp_replace('(n''t|''s|''m|''d|''ll|''re|''ve) ', ' \1 ', 'g')
        .regexp_extract_all('[^ ]+') AS tokens
FROM normalized_texts
