SELECT
    event_id,
    count(*) FILTER (response = 'yes') AS going,
    count(*) FILTER (response = 'no') AS declined,
    count(*) - going - declined AS other_members,
    coalesce(sum(guest_count) FILTER (response = 'yes'), 0)::BIGINT AS guest_total,
    going + guest_total AS headcount
FROM standing_answers
GROUP BY event_id
