WITH RECURSIVE cur AS ({current}),
links AS (
  SELECT c.id, p.id AS parent FROM cur c LEFT JOIN cur p ON c.parent_message_id = p.id
),
n AS (SELECT count(*) AS total FROM links),
walk(id, node, depth) AS (
  SELECT id, id, 0 FROM links
  UNION ALL
  SELECT w.id, l.parent, w.depth + 1
  FROM walk w JOIN links l ON l.id = w.node
  WHERE l.parent IS NOT NULL AND w.depth < (SELECT total FROM n)
),
ends AS (SELECT id, arg_max(node, depth) AS node, max(depth) AS depth FROM walk GROUP BY id)
SELECT id,
       CASE WHEN depth < (SELECT total FROM n) THEN node END AS root_id,
       CASE WHEN depth < (SELECT total FROM n) THEN depth END::INT AS depth
FROM ends
