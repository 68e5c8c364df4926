WITH cur AS ({current}),
counted AS (
  SELECT id, owner_user_name AS author,
         coalesce((length(lower(content)) - length(replace(lower(content), 'donut', ''))) // length('donut'), 0)::BIGINT AS count
  FROM cur
)
SELECT id, author, count FROM counted WHERE count > 0
