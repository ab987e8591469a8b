-- Each record with its text, and as `document` that text if it can be read as JSON.
SELECT
    *,
    CASE
        WHEN json_valid(raw_text) THEN raw_text
        WHEN NOT contains(raw_text, '"') AND json_valid(replace(raw_text, '''', '"'))
            THEN replace(raw_text, '''', '"')
    END AS document
FROM (
    SELECT partition, "offset", make_timestamp(epoch_us(timestamp)) AS timestamp, try(decode(value)) AS raw_text
    FROM topic_records
)
