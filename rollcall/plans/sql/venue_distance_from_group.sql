WITH trips AS (
    SELECT
        group_id,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(place.lat - home.lat) / 2), 2)
            + cos(radians(home.lat)) * cos(radians(place.lat)) * pow(sin(radians(place.lon - home.lon) / 2), 2)
        ))) AS km
    FROM located_details
    WHERE group_id IS NOT NULL AND home IS NOT NULL AND place IS NOT NULL
)
SELECT group_id, count(*) AS located_rows, avg(km) AS mean_km, max(km) AS max_km, count(*) FILTER (km > 50) AS far_rows
FROM trips
GROUP BY group_id
