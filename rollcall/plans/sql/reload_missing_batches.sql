SELECT * REPLACE (
    array_to_string(
        [coalesce(entry.urlkey, '') || '=' || coalesce(entry.topic_name, '') FOR entry IN group_topics], '|'
    ) AS group_topics
)
FROM rows_read ANTI JOIN rsvp_details USING (run_id, batch_id)
