-- All articles and reviews. Labels out of range become null.
SELECT 'news' AS corpus, 'train' AS split, id, if(target BETWEEN 0 AND 3, target, NULL) AS label,
    concat(title, content) AS text
FROM news_train
UNION ALL
SELECT 'news', 'test', id, NULL, concat(title, content) FROM news_test
UNION ALL
SELECT 'reviews', 'train', id, if(sentiment IN (0, 1), sentiment, NULL), coalesce(review, '')
FROM reviews_train
UNION ALL
SELECT 'reviews', 'test', id, NULL, coalesce(review, '') FROM reviews_test
