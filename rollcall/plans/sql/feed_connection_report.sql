WITH judged AS (
    SELECT
        *,
        regexp_full_match(line_text, '[ \t]*') AS blank,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY connection_id ORDER BY received_at)
            AS silence_us
    FROM checked_lines
)
SELECT
    connection_id,
    min(received_at) AS first_at,
    max(received_at) AS last_at,
    count(*) FILTER (valid) AS valid_lines,
    count(*) FILTER (blank) AS blank_lines,
    count(*) FILTER (NOT valid AND NOT blank) AS bad_lines,
    coalesce(max(silence_us) // 1000, 0) AS longest_silence_ms,
    arg_max(NOT valid AND NOT blank, line_id) AS ended_badly
FROM judged
GROUP BY connection_id
