SELECT
    group_id,
    member_id,
    min(timestamp) AS first_seen,
    count(*) AS messages,
    member_id IN (SELECT member_id FROM rsvp_details WHERE member_id IS NOT NULL) AS known_member
FROM topic_messages ANTI JOIN rsvp_details USING (group_id, member_id)
WHERE group_id IS NOT NULL AND member_id IS NOT NULL
GROUP BY group_id, member_id
