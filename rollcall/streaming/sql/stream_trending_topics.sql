WITH counts AS (
    SELECT time_bucket(INTERVAL 6 HOUR, timestamp) - to_hours(6 * back) AS window_start, urlkey, count(*) AS yes_count
    FROM (SELECT timestamp, unnest(urlkeys) AS urlkey FROM topic_messages WHERE response = 'yes'), range(4) w (back)
    GROUP BY ALL
),
gains AS (
    SELECT today.*, coalesce(earlier.yes_count, 0) AS previous_count, today.yes_count - previous_count AS gain
    FROM counts today
    LEFT JOIN counts earlier
        ON earlier.urlkey = today.urlkey AND earlier.window_start = today.window_start - INTERVAL 24 HOUR
)
SELECT
    window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY gain DESC, urlkey)::INTEGER AS rank,
    urlkey,
    yes_count,
    previous_count,
    gain
FROM gains
QUALIFY rank <= 10
