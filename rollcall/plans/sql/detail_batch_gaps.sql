SELECT
    run_id,
    previous + 1 AS first_missing,
    batch_id - 1 AS last_missing,
    batch_id - 1 - previous AS missing_batches
FROM (
    SELECT run_id, batch_id, lag(batch_id, 1, -1) OVER (PARTITION BY run_id ORDER BY batch_id) AS previous
    FROM rsvp_details
    WHERE batch_id >= 0
)
WHERE batch_id - 1 > previous
