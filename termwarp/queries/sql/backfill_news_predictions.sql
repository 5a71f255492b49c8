SELECT id, coalesce(strftime(make_timestamp(epoch_us(published_at)), '%Y-%m'), 'unknown') AS month,
    predicted
FROM news_test JOIN classify_news USING (id)
