WITH cur AS ({current})
SELECT owner_user_name AS author,
       sum(coalesce((length(lower(content)) - length(replace(lower(content), 'donut', ''))) // length('donut'), 0))::BIGINT AS count
FROM cur WHERE owner_user_name IS NOT NULL GROUP BY 1
