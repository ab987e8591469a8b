WITH RECURSIVE sightings AS (
    SELECT DISTINCT
        venue_id,
        translate(replace(venue_name, ' ', ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
        place.lat AS north,
        place.lon AS east
    FROM located_details
    WHERE venue_id IS NOT NULL AND place IS NOT NULL AND replace(venue_name, ' ', '') != ''
),
links AS (
    SELECT a.venue_id AS here, b.venue_id AS there
    FROM sightings a JOIN sightings b USING (name)
    WHERE 0.1 >= 2 * 6371 * asin(sqrt(least(1,
        pow(sin(radians(b.north - a.north) / 2), 2)
        + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(b.east - a.east) / 2), 2)
    )))
),
reach (venue_id, reached) AS (
    SELECT venue_id, venue_id FROM rsvp_details WHERE venue_id IS NOT NULL
    UNION
    SELECT venue_id, there FROM reach JOIN links ON here = reached
)
SELECT venue_id, min(reached) AS merged_id, count(*) AS merged_size
FROM reach
GROUP BY venue_id
