-- Each feed line, and as `document` its text if that is one JSON value.
SELECT
    line_id,
    connection_id,
    make_timestamp(epoch_us(received_at)) AS received_at,
    line_text,
    json_valid(line_text) AS valid,
    CASE WHEN json_valid(line_text) THEN line_text END AS document
FROM feed_lines
