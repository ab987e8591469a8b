WITH known (parent, names) AS (
    VALUES
        ('', ['venue', 'visibility', 'response', 'guests', 'member', 'rsvp_id', 'mtime', 'event', 'group']),
        ('venue', ['venue_name', 'lon', 'lat', 'venue_id']),
        ('member', ['member_id', 'photo', 'member_name']),
        ('event', ['event_name', 'event_id', 'time', 'event_url']),
        ('group', [
            'group_topics', 'group_city', 'group_country', 'group_id', 'group_name',
            'group_lon', 'group_urlname', 'group_state', 'group_lat'
        ])
),
places AS (
    SELECT
        timestamp,
        parent,
        names,
        CASE
            WHEN parent = '' THEN document::JSON
            ELSE json_extract(document, '$.*')[-list_position(list_reverse(json_keys(document)), parent)]
        END AS node
    FROM record_texts, known
    WHERE document = raw_text
)
SELECT parent, field, count(*) AS records, min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM (SELECT timestamp, parent, names, unnest(list_distinct(json_keys(node))) AS field FROM places)
WHERE NOT list_contains(names, field)
GROUP BY parent, field
