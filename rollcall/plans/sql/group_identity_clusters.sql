WITH RECURSIVE described AS (
    SELECT DISTINCT
        group_id,
        struct_pack(group_name, group_country, group_state, group_city, group_lat, group_lon) AS description
    FROM rsvp_details
    WHERE group_id IS NOT NULL AND group_name IS NOT NULL
),
links AS (
    SELECT a.group_id AS here, b.group_id AS there
    FROM described a JOIN described b ON a.description IS NOT DISTINCT FROM b.description
),
totals AS (
    SELECT group_id AS reached, count(response) AS responses
    FROM rsvp_details
    WHERE group_id IS NOT NULL
    GROUP BY group_id
),
reach (group_id, reached) AS (
    SELECT reached, reached FROM totals
    UNION
    SELECT group_id, there FROM reach JOIN links ON here = reached
)
SELECT group_id, min(reached) AS cluster_id, count(*) AS cluster_size, sum(responses)::BIGINT AS cluster_responses
FROM reach JOIN totals USING (reached)
GROUP BY group_id
