SELECT
    group_name, group_country, group_state, group_city, group_lat, group_lon, response,
    count(*) AS detail_rows,
    count(response) AS response_count
FROM feed_messages
WHERE valid
GROUP BY ALL
