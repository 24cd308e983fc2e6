-- Member groups as connected components of shared contacts.
WITH RECURSIVE norm AS (
    SELECT member_id, kind,
           CASE kind WHEN 'phone' THEN CASE WHEN regexp_replace(value, '[^0-9]', '', 'g') LIKE '84%'
                                            THEN '0' || substr(regexp_replace(value, '[^0-9]', '', 'g'), 3)
                                            ELSE regexp_replace(value, '[^0-9]', '', 'g') END
                     WHEN 'email' THEN lower(trim(value)) ELSE value END AS v
    FROM identity_links
), grp AS (SELECT kind, v FROM norm GROUP BY 1, 2 HAVING count(DISTINCT member_id) BETWEEN 2 AND 50),
edges AS (
    SELECT DISTINCT a.member_id AS s, b.member_id AS d
    FROM norm a JOIN norm b USING (kind, v) JOIN grp USING (kind, v) WHERE a.member_id <> b.member_id
), nodes AS (SELECT member_id AS id FROM members UNION SELECT member_id FROM identity_links),
reach(id, label) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT e.d, r.label FROM reach r JOIN edges e ON e.s = r.id
), lab AS (SELECT id, min(label) AS group_id FROM reach GROUP BY id),
mem AS (SELECT m.member_id, l.group_id FROM members m JOIN lab l ON l.id = m.member_id)
SELECT member_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM mem
