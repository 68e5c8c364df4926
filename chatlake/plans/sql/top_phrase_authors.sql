WITH cur AS ({current}),
counts AS (
  SELECT owner_user_name AS author,
         sum(coalesce((length(lower(content)) - length(replace(lower(content), 'donut', ''))) // length('donut'), 0))::BIGINT AS count
  FROM cur WHERE owner_user_name IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER (ORDER BY count DESC, author ASC))::INT AS rank, author, count
FROM counts ORDER BY count DESC, author ASC LIMIT 25
