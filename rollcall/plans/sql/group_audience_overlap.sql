WITH sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS size FROM audiences)
SELECT
    a.group_id AS group_a,
    b.group_id AS group_b,
    count(*) AS shared_members,
    a.size AS members_a,
    b.size AS members_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.member_id = b.member_id AND a.group_id < b.group_id
GROUP BY a.group_id, b.group_id, a.size, b.size
HAVING count(*) >= 2
