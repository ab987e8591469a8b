WITH counted AS (
    SELECT record.output, record.partition, "offset", timestamp, count(run_id) AS times_read
    FROM (SELECT *, unnest(['details', 'counts']) AS output FROM raw_archive) AS record
    LEFT JOIN commits
        ON commits.output = record.output AND commits.partition = record.partition
        AND start_offset <= "offset" AND "offset" < end_offset
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY output, partition ORDER BY "offset")
        - row_number() OVER (PARTITION BY output, partition, times_read ORDER BY "offset") AS stretch
    FROM counted
)
SELECT
    output,
    partition,
    min("offset") AS first_offset,
    max("offset") AS last_offset,
    times_read,
    count(*) AS records,
    min(timestamp) AS first_at,
    max(timestamp) AS last_at
FROM numbered
GROUP BY output, partition, times_read, stretch
