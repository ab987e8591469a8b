-- For a topic that fits into one micro-batch.
SELECT
    group_name, group_country, group_state, group_city, group_lat, group_lon, group_id,
    array_to_string(
        [coalesce(entry.urlkey, '') || '=' || coalesce(entry.topic_name, '') FOR entry IN group_topics], '|'
    ) AS group_topics,
    member_name, response, guests, venue_name, lon, lat, venue_id, visibility, member_id,
    event_name, event_id, time, event_url,
    0::BIGINT AS batch_id
FROM topic_messages
