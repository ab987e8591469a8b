SELECT
    group_name, group_country, group_state, group_city, group_lat, group_lon, response,
    count(response) AS response_count
FROM topic_messages
GROUP BY ALL
