WITH answers AS (
    SELECT
        member_id,
        answered_ms,
        response,
        answered_ms - lag(answered_ms) OVER (PARTITION BY member_id ORDER BY answered_ms) AS pause_ms
    FROM topic_messages
    WHERE member_id IS NOT NULL AND answered_ms IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY member_id ORDER BY answered_ms) AS sitting
    FROM answers
)
SELECT
    member_id,
    epoch_ms(min(answered_ms)) AS first_at,
    epoch_ms(max(answered_ms)) AS last_at,
    count(*) AS messages,
    count(*) FILTER (response = 'yes') AS yes_count
FROM numbered
GROUP BY member_id, sitting
