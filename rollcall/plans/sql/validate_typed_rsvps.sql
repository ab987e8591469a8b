WITH typed AS (
    SELECT
        partition,
        "offset",
        CASE WHEN regexp_full_match(rsvp_id, '[0-9]{1,18}') THEN rsvp_id::BIGINT END AS rsvp_id,
        CASE WHEN regexp_full_match(member_id, '[0-9]{1,18}') THEN member_id::BIGINT END AS member_id,
        CASE WHEN regexp_full_match(group_id, '[0-9]{1,18}') THEN group_id::BIGINT END AS group_id,
        nullif(event_id, '') AS event_id,
        nullif(translate(trim(response, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')
            AS response,
        guest_count AS guests,
        epoch_ms(answered_ms) AS responded_at,
        epoch_ms(start_ms) AS event_at
    FROM topic_messages
)
SELECT
    *,
    CASE
        WHEN rsvp_id IS NULL OR member_id IS NULL OR group_id IS NULL OR event_id IS NULL THEN 'bad_id'
        WHEN responded_at IS NULL THEN 'bad_time'
        WHEN response IS NULL THEN 'no_response'
        ELSE 'ok'
    END AS reason
FROM typed
