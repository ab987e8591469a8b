WITH keyed AS (
    SELECT
        timestamp::DATE AS day,
        struct_pack(group_name, group_country, group_state, group_city, group_lat, group_lon, response) AS key
    FROM topic_messages
),
per_day AS (
    SELECT day, count(DISTINCT key) AS active_keys, count(DISTINCT key) FILTER (day = first_day) AS new_keys
    FROM (SELECT *, min(day) OVER (PARTITION BY key) AS first_day FROM keyed)
    GROUP BY day
)
SELECT *, (sum(new_keys) OVER (ORDER BY day))::BIGINT AS total_keys
FROM per_day
