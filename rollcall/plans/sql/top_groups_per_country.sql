SELECT
    group_country,
    row_number() OVER (
        PARTITION BY group_country
        ORDER BY
            sum(response_count) DESC, group_name NULLS LAST, group_state NULLS LAST, group_city NULLS LAST,
            group_lat NULLS LAST, group_lon NULLS LAST
    )::INTEGER AS rank,
    group_name, group_state, group_city, group_lat, group_lon,
    sum(response_count)::BIGINT AS yes_count
FROM final_counts
WHERE response = 'yes'
GROUP BY group_name, group_country, group_state, group_city, group_lat, group_lon
QUALIFY rank <= 10
