WITH news_uses AS (SELECT * FROM term_uses WHERE corpus = 'news'),
per_article AS (
    SELECT id, sum(uses) AS all_uses,
        sum(uses) FILTER (v.term IS NULL) AS dropped,
        sum(uses) FILTER (seen.term IS NULL) AS unseen,
        count(v.term) AS kept_terms
    FROM news_uses u
    LEFT JOIN vocabularies v ON v.corpus = 'news' AND v.term = u.term
    LEFT JOIN (SELECT DISTINCT term FROM news_uses WHERE split = 'train') seen ON seen.term = u.term
    WHERE split = 'test'
    GROUP BY id
)
SELECT publisher_id, count(*) AS articles,
    coalesce(sum(all_uses), 0)::BIGINT AS term_uses,
    coalesce(sum(dropped), 0)::BIGINT AS dropped_uses,
    coalesce(sum(unseen), 0)::BIGINT AS unseen_uses,
    dropped_uses::DOUBLE / nullif(term_uses, 0) AS dropped_share,
    count(*) FILTER (coalesce(kept_terms, 0) = 0) AS empty_articles
FROM news_test LEFT JOIN per_article USING (id)
GROUP BY publisher_id
