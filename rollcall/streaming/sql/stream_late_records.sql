SELECT
    partition,
    "offset",
    rsvp_id,
    epoch_ms(date_trunc('millisecond', timestamp)) - answered_ms AS delay_ms,
    CASE
        WHEN delay_ms IS NULL THEN 'undated'
        WHEN delay_ms > 3600000 THEN 'late'
        WHEN delay_ms < -60000 THEN 'future'
        ELSE 'on_time'
    END AS route
FROM topic_messages
