SELECT
    date_trunc('hour', epoch_ms(answered_ms)) AS hour_start,
    group_country,
    response,
    count(response) AS response_count
FROM topic_messages
WHERE answered_ms IS NOT NULL
GROUP BY ALL
