SELECT
    group_id, group_name, group_country, group_state, group_city, group_lat, group_lon,
    count(*) AS detail_rows,
    count(*) OVER (PARTITION BY group_id) AS descriptions_of_id,
    count(*) OVER (PARTITION BY group_name, group_country, group_state, group_city, group_lat, group_lon)
        AS ids_of_description
FROM rsvp_details
WHERE group_id IS NOT NULL
GROUP BY group_id, group_name, group_country, group_state, group_city, group_lat, group_lon
QUALIFY descriptions_of_id > 1 OR ids_of_description > 1
