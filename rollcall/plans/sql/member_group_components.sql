-- Each group's id spreads along the links for as long as it is smaller than the ids it meets.
WITH RECURSIVE links AS (
    SELECT DISTINCT a.group_id AS here, b.group_id AS there FROM audiences a JOIN audiences b USING (member_id)
),
spread (origin, reached) AS (
    SELECT here, here FROM links GROUP BY here HAVING here = min(there)
    UNION
    SELECT origin, there FROM spread JOIN links ON here = reached AND origin < there
),
labelled AS (SELECT reached AS group_id, min(origin) AS component_id FROM spread GROUP BY reached),
sizes AS (
    SELECT component_id, count(DISTINCT group_id) AS component_groups, count(DISTINCT member_id) AS component_members
    FROM labelled JOIN audiences USING (group_id)
    GROUP BY component_id
)
SELECT group_id, component_id, component_groups, component_members
FROM labelled JOIN sizes USING (component_id)
