WITH placed AS (
    SELECT TRY_CAST(group_lat AS DOUBLE) AS lat, TRY_CAST(group_lon AS DOUBLE) AS lon, response, response_count
    FROM final_counts
    WHERE regexp_full_match(group_lat, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
        AND regexp_full_match(group_lon, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
)
SELECT
    floor(lat)::INTEGER AS cell_lat,
    floor(lon)::INTEGER AS cell_lon,
    sum(response_count)::BIGINT AS response_count,
    coalesce(sum(response_count) FILTER (response = 'yes'), 0)::BIGINT AS yes_count,
    coalesce(sum(response_count) FILTER (response = 'no'), 0)::BIGINT AS no_count
FROM placed
WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND (lat != 0 OR lon != 0)
GROUP BY ALL
