WITH {feed_events},
msg AS (
  SELECT * FROM typed WHERE event_type IN (1, 2, 6, 8, 10, 18, 19, 20) AND message_id IS NOT NULL
),
last_event AS (
  SELECT * FROM msg QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq DESC, pos DESC) = 1
),
last_room AS (
  SELECT message_id, room_id FROM msg WHERE event_type <> 19
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq DESC, pos DESC) = 1
),
last_post AS (
  SELECT message_id, user_id, user_name, time_stamp FROM msg WHERE event_type = 1
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq DESC, pos DESC) = 1
),
zero_stars AS (
  SELECT message_id, bool_or(stars = 0) AS any_zero FROM msg GROUP BY message_id
)
SELECT l.message_id AS id, l.content, l.content IS NULL AS deleted, l.edits, l.stars,
       CASE WHEN z.any_zero THEN false END AS starred_by_you,
       l.owner_stars > 0 AS pinned, CASE WHEN l.owner_stars > 0 THEN NULL ELSE 0 END::INT AS pins,
       l.target_user_id, l.parent_id AS parent_message_id, r.room_id,
       p.user_id AS owner_user_id, p.user_name AS owner_user_name, to_timestamp(p.time_stamp)::TIMESTAMP AS posted_at
FROM last_event l
LEFT JOIN last_room r USING (message_id)
LEFT JOIN last_post p USING (message_id)
JOIN zero_stars z USING (message_id)
