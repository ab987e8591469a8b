WITH bins AS (
    SELECT
        group_country,
        response,
        least(greatest(floor((start_ms - answered_ms) / 86400000), -1), 60)::INTEGER AS lead_days,
        count(*) AS messages
    FROM topic_messages
    WHERE response IS NOT NULL AND start_ms IS NOT NULL AND answered_ms IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    sum(messages) OVER (PARTITION BY group_country, response ORDER BY lead_days DESC)
        / sum(messages) OVER (PARTITION BY group_country, response) AS share_by_then
FROM bins
