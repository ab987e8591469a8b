SELECT a.member_id, a.event_id AS event_a, b.event_id AS event_b, abs(a.start_ms - b.start_ms) AS gap_ms
FROM standing_answers a JOIN standing_answers b ON a.member_id = b.member_id AND a.event_id < b.event_id
WHERE a.response = 'yes' AND b.response = 'yes' AND abs(a.start_ms - b.start_ms) < 7200000
