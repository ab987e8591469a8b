-- The rows of a view with a `document` column, each with its message's leaves as text.
-- Lists of fields are reversed so that the last of a repeated name is found first.
WITH top_level AS (
    SELECT
        *,
        list_reverse(json_keys(document)) AS names,
        CASE WHEN json_type(document) = 'OBJECT' THEN list_reverse(json_extract(document, '$.*')) END AS nodes
    FROM $texts
),
parents AS (
    SELECT
        *,
        [
            {'name': name, 'node': nodes[list_position(names, name)]}
            FOR name IN ['venue', 'member', 'event', 'group']
            IF json_type(nodes[list_position(names, name)]) = 'OBJECT'
        ] AS objects
    FROM top_level
),
fields AS (
    SELECT
        * EXCLUDE (names, nodes, objects),
        list_concat(
            names, flatten([[o.name || '.' || key FOR key IN list_reverse(json_keys(o.node))] FOR o IN objects])
        ) AS paths,
        list_concat(nodes, flatten([list_reverse(json_extract(o.node, '$.*')) FOR o IN objects])) AS nodes
    FROM parents
),
spelled AS (
    SELECT
        * EXCLUDE (nodes),
        nodes[list_position(paths, 'group.group_topics')] AS topic_list,
        [
            CASE
                WHEN json_type(node) != 'DOUBLE' OR regexp_full_match(node, '-?[0-9]+') THEN node ->> '$'
                WHEN node::DOUBLE = 0 OR (abs(node::DOUBLE) >= 1e-3 AND abs(node::DOUBLE) < 1e7)
                    THEN node::DOUBLE::VARCHAR
                ELSE regexp_replace(printf('%.14e', node::DOUBLE), '(\.[0-9]+?)0*e\+?(-?)0*', '\1E\2')
            END
            FOR node IN nodes
        ] AS texts
    FROM fields
),
leaves AS (
    SELECT
        * EXCLUDE (paths, texts, topic_list),
        texts[list_position(paths, 'venue.venue_name')] AS venue_name,
        texts[list_position(paths, 'venue.lon')] AS lon,
        texts[list_position(paths, 'venue.lat')] AS lat,
        texts[list_position(paths, 'venue.venue_id')] AS venue_id,
        texts[list_position(paths, 'visibility')] AS visibility,
        texts[list_position(paths, 'response')] AS response,
        texts[list_position(paths, 'guests')] AS guests,
        texts[list_position(paths, 'member.member_id')] AS member_id,
        texts[list_position(paths, 'member.photo')] AS photo,
        texts[list_position(paths, 'member.member_name')] AS member_name,
        texts[list_position(paths, 'rsvp_id')] AS rsvp_id,
        texts[list_position(paths, 'mtime')] AS mtime,
        texts[list_position(paths, 'event.event_name')] AS event_name,
        texts[list_position(paths, 'event.event_id')] AS event_id,
        texts[list_position(paths, 'event.time')] AS time,
        texts[list_position(paths, 'event.event_url')] AS event_url,
        texts[list_position(paths, 'group.group_city')] AS group_city,
        texts[list_position(paths, 'group.group_country')] AS group_country,
        texts[list_position(paths, 'group.group_id')] AS group_id,
        texts[list_position(paths, 'group.group_name')] AS group_name,
        texts[list_position(paths, 'group.group_lon')] AS group_lon,
        texts[list_position(paths, 'group.group_urlname')] AS group_urlname,
        texts[list_position(paths, 'group.group_state')] AS group_state,
        texts[list_position(paths, 'group.group_lat')] AS group_lat,
        CASE
            WHEN json_type(topic_list) = 'ARRAY' AND list_has_all(['OBJECT', 'NULL'], json_type(topic_list, '$[*]'))
                THEN json_transform(topic_list, '[{"urlkey": "VARCHAR", "topic_name": "VARCHAR"}]')
        END AS group_topics
    FROM spelled
)
SELECT
    *,
    CASE WHEN regexp_full_match(mtime, '[0-9]{1,13}') THEN mtime::BIGINT END AS answered_ms,
    CASE WHEN regexp_full_match(time, '[0-9]{1,13}') THEN time::BIGINT END AS start_ms,
    CASE WHEN regexp_full_match(guests, '[0-9]{1,3}') THEN guests::INTEGER END AS guest_count,
    list_distinct([entry.urlkey FOR entry IN group_topics]) AS urlkeys
FROM leaves
