SELECT * REPLACE (
    array_to_string(
        [coalesce(entry.urlkey, '') || '=' || coalesce(entry.topic_name, '') FOR entry IN group_topics], '|'
    ) AS group_topics
)
FROM (SELECT *, count(*) AS copies FROM rsvp_details GROUP BY ALL)
