WITH deliveries AS (
    SELECT count(*) AS copies, min(timestamp) AS first_at, max(timestamp) AS last_at
    FROM topic_records
    WHERE value IS NOT NULL
    GROUP BY value
)
SELECT
    make_timestamp(epoch_us(first_at))::DATE AS day,
    count(*) AS messages,
    count(*) FILTER (copies > 1) AS redelivered,
    sum(copies - 1)::BIGINT AS extra_records,
    max(epoch_us(last_at) // 1000 - epoch_us(first_at) // 1000) AS longest_span_ms
FROM deliveries
GROUP BY day
