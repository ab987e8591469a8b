WITH steps AS (
    SELECT
        rsvp_id,
        lag(response) OVER answers AS from_response,
        response AS to_response,
        answered_ms - lag(answered_ms) OVER answers AS wait_ms
    FROM topic_messages
    WHERE rsvp_id IS NOT NULL AND response IS NOT NULL AND answered_ms IS NOT NULL
    WINDOW answers AS (PARTITION BY rsvp_id ORDER BY recency)
)
SELECT
    from_response,
    to_response,
    count(*) AS changes,
    count(DISTINCT rsvp_id) AS rsvps,
    list(wait_ms ORDER BY wait_ms)[(count(*) + 1) // 2] AS median_wait_ms
FROM steps
WHERE from_response != to_response
GROUP BY from_response, to_response
