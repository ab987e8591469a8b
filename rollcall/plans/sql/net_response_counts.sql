SELECT
    group_id,
    response,
    count(*) AS messages,
    count(*) FILTER (stands) AS standing,
    count(*) FILTER (NOT stands AND member_id IS NOT NULL AND event_id IS NOT NULL) AS superseded,
    count(*) FILTER (member_id IS NULL OR event_id IS NULL) AS unattributed
FROM (SELECT *, recency IN (SELECT recency FROM standing_answers) AS stands FROM topic_messages)
GROUP BY group_id, response
