-- The detail rows with the group's and the venue's coordinates, each null unless usable.
SELECT
    *,
    CASE
        WHEN regexp_full_match(group_lat, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
            AND regexp_full_match(group_lon, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
            AND abs(TRY_CAST(group_lat AS DOUBLE)) <= 90
            AND abs(TRY_CAST(group_lon AS DOUBLE)) <= 180
            AND (TRY_CAST(group_lat AS DOUBLE) != 0 OR TRY_CAST(group_lon AS DOUBLE) != 0)
            THEN {'lat': group_lat::DOUBLE, 'lon': group_lon::DOUBLE}
    END AS home,
    CASE
        WHEN regexp_full_match(lat, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
            AND regexp_full_match(lon, '-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?')
            AND abs(TRY_CAST(lat AS DOUBLE)) <= 90
            AND abs(TRY_CAST(lon AS DOUBLE)) <= 180
            AND (TRY_CAST(lat AS DOUBLE) != 0 OR TRY_CAST(lon AS DOUBLE) != 0)
            THEN {'lat': lat::DOUBLE, 'lon': lon::DOUBLE}
    END AS place
FROM rsvp_details
