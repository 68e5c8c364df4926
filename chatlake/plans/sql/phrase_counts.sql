WITH cur AS ({current})
SELECT id, coalesce((length(lower(content)) - length(replace(lower(content), 'donut', ''))) // length('donut'), 0)::BIGINT AS count
FROM cur
