SELECT
    partition,
    count(*) AS records,
    min("offset") AS first_offset,
    max("offset") AS last_offset,
    max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
    count(*) FILTER (timestamp < newest) AS out_of_order,
    count(*) - count(value) AS null_values,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM (SELECT *, max(timestamp) OVER (PARTITION BY partition ORDER BY "offset") AS newest FROM topic_records)
GROUP BY partition
