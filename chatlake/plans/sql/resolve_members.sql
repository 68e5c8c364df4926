WITH cur AS ({current}),
pairs AS (
  SELECT id, unnest(range(least(len(pinner_user_ids), len(pinner_user_names)))) AS i, pinner_user_ids, pinner_user_names
  FROM cur WHERE pinner_user_ids IS NOT NULL AND pinner_user_names IS NOT NULL
)
SELECT id, i::INT AS pos, pinner_user_ids[i + 1] AS user_id, pinner_user_names[i + 1] AS user_name FROM pairs
