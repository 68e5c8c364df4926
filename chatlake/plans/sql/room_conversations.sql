WITH state AS ({message_state}),
gaps AS (
  SELECT *, coalesce(epoch_us(posted_at) - epoch_us(lag(posted_at) OVER room) > 30 * 60 * 1000000, true) AS starts
  FROM state WHERE posted_at IS NOT NULL
  WINDOW room AS (PARTITION BY room_id ORDER BY posted_at, id)
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY room_id ORDER BY posted_at, id) AS n FROM gaps
)
SELECT room_id, min(posted_at) AS started_at, max(posted_at) AS ended_at, arg_min(id, (posted_at, id)) AS first_id,
       count(*) AS messages, count(DISTINCT owner_user_id) AS participants
FROM numbered GROUP BY room_id, n
