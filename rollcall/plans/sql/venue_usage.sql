WITH best_attended AS (
    SELECT venue_id, event_id AS top_event_id, count(DISTINCT member_id) AS attendance
    FROM rsvp_details
    WHERE response = 'yes' AND event_id IS NOT NULL AND member_id IS NOT NULL
    GROUP BY venue_id, event_id
    QUALIFY 1 = row_number() OVER (PARTITION BY venue_id ORDER BY attendance DESC, event_id)
)
SELECT
    venue_id,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT group_id) AS group_count,
    count(DISTINCT member_id) FILTER (response = 'yes') AS visitors,
    top_event_id,
    coalesce(attendance, 0) AS top_event_visitors
FROM rsvp_details LEFT JOIN best_attended USING (venue_id)
WHERE venue_id IS NOT NULL
GROUP BY venue_id, top_event_id, attendance
