SELECT
    member_id,
    event_id,
    epoch_ms(cancelled.answered_ms) AS cancelled_at,
    epoch_ms(max(accepted.answered_ms)) AS accepted_at
FROM topic_messages cancelled JOIN topic_messages accepted USING (member_id, event_id)
WHERE cancelled.response = 'no'
    AND accepted.response = 'yes'
    AND cancelled.answered_ms - accepted.answered_ms BETWEEN 1 AND 86400000
GROUP BY ALL
