SELECT
    group_name, group_country, group_state, group_city, group_lat, group_lon, response,
    coalesce(sum(response_count), 0)::BIGINT AS earlier_count,
    count(response) FILTER (recency IS NOT NULL) AS new_count,
    (coalesce(sum(response_count), 0) + count(response) FILTER (recency IS NOT NULL))::BIGINT AS response_count
FROM (FROM final_counts UNION ALL BY NAME FROM topic_messages)
GROUP BY ALL
