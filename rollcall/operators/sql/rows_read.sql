-- The flat row of each archived record, once for every logged detail batch that read it.
SELECT
    run_id, batch_id, record.partition, "offset",
    group_name, group_country, group_state, group_city, group_lat, group_lon, group_id, group_topics,
    member_name, response, guests, venue_name, lon, lat, venue_id, visibility, member_id,
    event_name, event_id, time, event_url
FROM archived_leaves AS record
JOIN detail_batch_log AS log ON log.partition = record.partition AND start_offset <= "offset" AND "offset" < end_offset
