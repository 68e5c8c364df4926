WITH {feed_events},
posts AS (
  SELECT message_id, CASE WHEN user_id IS NULL THEN 'unknown' ELSE user_name END AS author
  FROM typed WHERE event_type = 1 AND message_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY seq DESC, pos DESC) = 1
),
counts AS (SELECT author, count(*)::BIGINT AS count FROM posts WHERE author IS NOT NULL GROUP BY author)
SELECT (row_number() OVER (ORDER BY count DESC, author ASC))::INT AS rank, author, count
FROM counts ORDER BY count DESC, author ASC LIMIT 25
