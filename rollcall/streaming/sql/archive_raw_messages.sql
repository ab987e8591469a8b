SELECT partition, "offset", timestamp, timestamp::DATE AS day, raw_text AS message
FROM record_texts
