WITH cur AS ({current}),
flags AS (
  SELECT id, coalesce(edited AND edits IS NULL, false) AS e, coalesce(pinned AND pins IS NULL, false) AS p FROM cur
)
SELECT id, CASE WHEN e AND p THEN 'edits,pins' WHEN e THEN 'edits' ELSE 'pins' END AS reason
FROM flags WHERE e OR p
