WITH active AS (
    SELECT group_country AS country, member_id, timestamp::DATE AS active_day
    FROM topic_messages
    WHERE member_id IS NOT NULL
),
days AS (SELECT DISTINCT country AS group_country, active_day AS day FROM active)
SELECT
    group_country,
    day,
    count(DISTINCT member_id) FILTER (active_day = day) AS daily_members,
    count(DISTINCT member_id) AS weekly_members
FROM days JOIN active ON country IS NOT DISTINCT FROM group_country AND active_day BETWEEN day - 6 AND day
GROUP BY group_country, day
