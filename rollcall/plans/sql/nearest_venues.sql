WITH positions AS (
    SELECT venue_id, place.lat AS north, place.lon AS east
    FROM located_details
    WHERE venue_id IS NOT NULL AND place IS NOT NULL
    GROUP BY venue_id, lat, lon, north, east
    QUALIFY 1 = row_number() OVER (PARTITION BY venue_id ORDER BY count(*) DESC, lat, lon)
),
distances AS (
    SELECT
        a.venue_id,
        b.venue_id AS neighbour_id,
        2 * 6371 * asin(sqrt(least(1,
            pow(sin(radians(b.north - a.north) / 2), 2)
            + cos(radians(a.north)) * cos(radians(b.north)) * pow(sin(radians(b.east - a.east) / 2), 2)
        ))) AS distance_km
    FROM positions a JOIN positions b ON a.venue_id != b.venue_id
)
SELECT
    venue_id,
    row_number() OVER (PARTITION BY venue_id ORDER BY round(distance_km * 1e6), neighbour_id)::INTEGER AS rank,
    neighbour_id,
    distance_km
FROM distances
WHERE distance_km <= 2
QUALIFY rank <= 3
