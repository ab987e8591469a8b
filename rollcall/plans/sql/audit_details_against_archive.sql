WITH rows AS (
    SELECT * EXCLUDE (partition, "offset"), 1 AS expected, 0 AS stored FROM rows_read
    UNION ALL BY NAME
    SELECT *, 0 AS expected, 1 AS stored FROM rsvp_details
),
compared AS (
    SELECT * EXCLUDE (expected, stored), sum(expected) AS e, sum(stored) AS s FROM rows GROUP BY ALL
)
SELECT
    run_id,
    batch_id,
    count(in_log) > 0 AS logged,
    coalesce(sum(e), 0)::BIGINT AS expected_rows,
    coalesce(sum(s), 0)::BIGINT AS stored_rows,
    coalesce(sum(e - s) FILTER (e > s), 0)::BIGINT AS missing_rows,
    coalesce(sum(s - e) FILTER (s > e AND e > 0), 0)::BIGINT AS retried_rows,
    coalesce(sum(s) FILTER (e = 0), 0)::BIGINT AS unexplained_rows
FROM compared FULL JOIN (SELECT DISTINCT run_id, batch_id, true AS in_log FROM detail_batch_log) USING (run_id, batch_id)
GROUP BY run_id, batch_id
