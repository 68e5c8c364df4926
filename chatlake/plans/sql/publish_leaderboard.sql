WITH cur AS ({current}),
counts AS (
  SELECT owner_user_name AS author, count(*)::BIGINT AS count
  FROM cur WHERE owner_user_name IS NOT NULL GROUP BY 1
),
ranked AS (
  SELECT 'top25_posters' AS board, (row_number() OVER (ORDER BY count DESC, author ASC))::INT AS rank, author, count
  FROM counts
)
SELECT board, rank, author, count FROM ranked WHERE rank <= 25
