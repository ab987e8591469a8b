SELECT
    group_id,
    count(*) FILTER (response = 'yes') AS yes_count,
    count(*) FILTER (response = 'no') AS no_count,
    count(*) - yes_count - no_count AS other_count,
    yes_count / nullif(yes_count + no_count, 0) AS yes_share,
    count(DISTINCT member_id) AS members,
    count(DISTINCT event_id) AS events,
    sum(CASE WHEN response = 'yes' AND regexp_full_match(guests, '[0-9]{1,3}') THEN guests::INTEGER ELSE 0 END)::BIGINT
        AS guest_total
FROM rsvp_details
WHERE group_id IS NOT NULL
GROUP BY group_id
