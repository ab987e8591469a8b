WITH dated AS (
    SELECT group_country AS country, response, epoch_ms(answered_ms) AS answered_at
    FROM topic_messages
    WHERE answered_ms IS NOT NULL
),
grid AS (
    SELECT country AS group_country, total, weekday::INTEGER AS weekday, hour::INTEGER AS hour
    FROM (SELECT country, count(*) AS total FROM dated GROUP BY country), range(1, 8) d (weekday), range(24) h (hour)
)
SELECT
    group_country,
    weekday,
    hour,
    count(answered_at) AS messages,
    count(*) FILTER (response = 'yes') AS yes_count,
    count(answered_at) / total AS share
FROM grid
LEFT JOIN dated
    ON country IS NOT DISTINCT FROM group_country AND isodow(answered_at) = weekday AND hour(answered_at) = hour
GROUP BY group_country, weekday, hour, total
