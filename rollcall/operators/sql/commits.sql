-- The committed rows of both batch logs.
SELECT *, 'details' AS output FROM detail_batch_log WHERE committed_at IS NOT NULL
UNION ALL
SELECT *, 'counts' AS output FROM count_batch_log WHERE committed_at IS NOT NULL
