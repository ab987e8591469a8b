SELECT
    CASE grouping(group_country, group_state, group_city)
        WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'country' ELSE 'world'
    END AS level,
    group_country,
    group_state,
    group_city,
    count(response) AS response_count,
    count(*) FILTER (response = 'yes') AS yes_count,
    count(*) FILTER (response = 'no') AS no_count,
    count(DISTINCT group_id) AS group_count
FROM rsvp_details
GROUP BY ROLLUP (group_country, group_state, group_city)
HAVING count(*) > 0
