WITH logged AS (
    SELECT
        run_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response, batch_id,
        max(response_count) AS response_count
    FROM count_log
    GROUP BY ALL
)
SELECT
    *,
    response_count - lag(response_count, 1, 0) OVER (
        PARTITION BY run_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response
        ORDER BY batch_id
    ) AS added
FROM logged
