WITH active AS (
    SELECT DISTINCT member_id, date_trunc('week', timestamp)::DATE AS week
    FROM topic_messages
    WHERE member_id IS NOT NULL
),
cohorts AS (
    SELECT member_id, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active
    GROUP BY member_id
)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS weeks_since,
    count(*) AS active_members,
    cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (member_id)
GROUP BY cohort_week, week, cohort_size
