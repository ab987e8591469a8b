WITH entries AS (
    SELECT *, unnest(group_topics) AS entry FROM (SELECT *, row_number() OVER () AS row_id FROM rsvp_details)
),
carried AS (
    SELECT row_id, group_id, member_id, response, entry.urlkey, min(entry.topic_name) AS topic_name
    FROM entries
    WHERE entry.urlkey IS NOT NULL
    GROUP BY ALL
)
SELECT
    urlkey,
    min(topic_name) AS topic_name,
    count(*) AS detail_rows,
    count(*) FILTER (response = 'yes') AS yes_count,
    count(*) FILTER (response = 'no') AS no_count,
    count(DISTINCT group_id) AS group_count,
    count(DISTINCT member_id) AS members
FROM carried
GROUP BY urlkey
