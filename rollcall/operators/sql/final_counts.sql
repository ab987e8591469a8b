-- The last logged row of each run and count key.
SELECT *
FROM count_log
QUALIFY 1 = row_number() OVER (
    PARTITION BY run_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response
    ORDER BY batch_id DESC, response_count DESC
)
