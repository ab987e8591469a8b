-- Within a stretch, a record's number in its group and its number in its description rise together.
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY group_id ORDER BY timestamp, partition, "offset") AS in_group,
        row_number() OVER (
            PARTITION BY group_id, group_name, group_country, group_state, group_city, group_lat, group_lon
            ORDER BY timestamp, partition, "offset"
        ) AS in_description
    FROM topic_messages
    WHERE group_id IS NOT NULL
)
SELECT
    group_id,
    (row_number() OVER versions)::INTEGER AS version,
    group_name, group_country, group_state, group_city, group_lat, group_lon,
    min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER versions AS valid_to,
    count(*) AS messages
FROM numbered
GROUP BY group_id, group_name, group_country, group_state, group_city, group_lat, group_lon, in_group - in_description
WINDOW versions AS (PARTITION BY group_id ORDER BY min(in_group))
