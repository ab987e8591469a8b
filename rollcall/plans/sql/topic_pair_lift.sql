WITH sized AS (SELECT *, count(*) OVER (PARTITION BY urlkey) AS size FROM topic_sets)
SELECT
    a.urlkey AS topic_a,
    b.urlkey AS topic_b,
    count(*) AS groups_both,
    a.size AS groups_a,
    b.size AS groups_b,
    count(*) * (SELECT count(DISTINCT group_id) FROM topic_sets) / (a.size * b.size) AS lift
FROM sized a JOIN sized b ON a.group_id = b.group_id AND a.urlkey < b.urlkey
GROUP BY a.urlkey, b.urlkey, a.size, b.size
HAVING count(*) >= 3
