SELECT
    partition, "offset", timestamp,
    venue_name, lon, lat, venue_id, visibility, response, guests, member_id, photo, member_name,
    rsvp_id, mtime, event_name, event_id, time, event_url,
    array_to_string(
        [coalesce(entry.urlkey, '') || '=' || coalesce(entry.topic_name, '') FOR entry IN group_topics], '|'
    ) AS group_topics,
    group_city, group_country, group_id, group_name, group_lon, group_urlname, group_state, group_lat
FROM topic_messages
