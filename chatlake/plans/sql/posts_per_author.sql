WITH cur AS ({current})
SELECT owner_user_name AS author, count(*)::BIGINT AS count
FROM cur WHERE owner_user_name IS NOT NULL GROUP BY 1
