WITH liked AS (
    SELECT member_id, urlkey, count(*) AS times
    FROM (
        SELECT member_id, unnest(list_distinct([entry.urlkey FOR entry IN group_topics])) AS urlkey
        FROM rsvp_details
        WHERE response = 'yes'
    )
    GROUP BY member_id, urlkey
),
favourites AS (SELECT member_id, first(urlkey ORDER BY times DESC, urlkey) AS top_topic FROM liked GROUP BY member_id)
SELECT
    member_id,
    count(*) AS detail_rows,
    count(*) FILTER (response = 'yes') AS yes_count,
    count(*) FILTER (response = 'no') AS no_count,
    count(DISTINCT group_id) AS group_count,
    count(DISTINCT event_id) AS event_count,
    top_topic
FROM rsvp_details LEFT JOIN favourites USING (member_id)
WHERE member_id IS NOT NULL
GROUP BY member_id, top_topic
