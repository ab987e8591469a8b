-- The topic's messages, numbered from the oldest to the latest.
SELECT *, row_number() OVER (ORDER BY answered_ms NULLS FIRST, timestamp, partition, "offset") AS recency
FROM record_leaves
