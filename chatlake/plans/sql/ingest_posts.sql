WITH {feed_events},
posts AS (
  SELECT * FROM typed WHERE event_type = 1 AND message_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq DESC, pos DESC) = 1
)
SELECT message_id AS id, content,
       CASE WHEN user_id IS NULL THEN 0 ELSE user_id END AS owner_user_id,
       CASE WHEN user_id IS NULL THEN 'unknown' ELSE user_name END AS owner_user_name,
       parent_id AS parent_message_id, edits > 0 AS edited, edits, stars, stars > 0 AS starred,
       false AS starred_by_you, owner_stars > 0 AS pinned, CASE WHEN owner_stars > 0 THEN NULL ELSE 0 END::INT AS pins
FROM posts
