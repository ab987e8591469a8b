WITH stored AS (
    SELECT
        struct_pack(run_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response) AS key,
        count(response) AS detail_count
    FROM rsvp_details
    GROUP BY ALL
),
logged AS (
    SELECT
        struct_pack(run_id, group_name, group_country, group_state, group_city, group_lat, group_lon, response) AS key,
        response_count AS logged_count
    FROM final_counts
)
SELECT
    unnest(coalesce(stored.key, logged.key)),
    detail_count,
    logged_count,
    CASE
        WHEN logged_count IS NULL THEN 'details_only'
        WHEN detail_count IS NULL THEN 'log_only'
        WHEN detail_count = logged_count THEN 'match'
        WHEN detail_count > logged_count THEN 'details_ahead'
        ELSE 'log_ahead'
    END AS status
FROM stored FULL JOIN logged ON stored.key IS NOT DISTINCT FROM logged.key
