-- The members who have said yes to each group.
SELECT DISTINCT group_id, member_id
FROM rsvp_details
WHERE response = 'yes' AND group_id IS NOT NULL AND member_id IS NOT NULL
