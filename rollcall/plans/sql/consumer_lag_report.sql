WITH arrivals AS (
    SELECT partition, "offset", max(timestamp) OVER (PARTITION BY partition ORDER BY "offset") AS arrival
    FROM raw_archive
)
SELECT
    output,
    run_id,
    batch_id,
    commits.partition,
    committed_at,
    end_offset,
    max("offset") + 1 AS topic_end,
    count(*) FILTER ("offset" >= end_offset) AS lag_records,
    coalesce(max(epoch_us(committed_at) - epoch_us(arrival)) FILTER ("offset" >= end_offset) // 1000, 0) AS lag_ms
FROM commits LEFT JOIN arrivals ON arrivals.partition = commits.partition AND arrival <= committed_at
GROUP BY ALL
