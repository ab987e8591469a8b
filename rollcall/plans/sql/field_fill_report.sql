WITH texts AS (
    SELECT * REPLACE (repeat('x', len(group_topics)) AS group_topics) FROM topic_messages
)
SELECT
    timestamp::DATE AS day,
    field,
    count(*) AS records,
    count(*) - count(content) AS null_count,
    count(*) FILTER (content = '') AS empty_count,
    count(*) FILTER (content != '') / count(*) AS fill_rate
FROM texts UNPIVOT INCLUDE NULLS (
    content FOR field IN (
        venue_name, lon, lat, venue_id, visibility, response, guests, member_id, photo, member_name,
        rsvp_id, mtime, event_name, event_id, "time", event_url, group_topics, group_city, group_country,
        group_id, group_name, group_lon, group_urlname, group_state, group_lat
    )
)
GROUP BY ALL
