SELECT
    run_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response,
    first(response_count ORDER BY batch_id DESC, response_count DESC) AS response_count,
    max(batch_id) AS batch_id,
    count(DISTINCT batch_id) AS logged_batches
FROM count_log
GROUP BY ALL
