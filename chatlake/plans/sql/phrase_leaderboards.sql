WITH cur AS ({current}),
boards AS (SELECT DISTINCT board, phrase FROM phrase_boards WHERE phrase IS NOT NULL AND length(phrase) > 0),
counts AS (
  SELECT b.board, m.owner_user_name AS author,
         sum(coalesce((length(lower(m.content)) - length(replace(lower(m.content), b.phrase, ''))) // length(b.phrase), 0))::BIGINT AS count
  FROM cur m, boards b
  WHERE m.owner_user_name IS NOT NULL
  GROUP BY 1, 2
),
ranked AS (
  SELECT board, (row_number() OVER (PARTITION BY board ORDER BY count DESC, author ASC))::INT AS rank, author, count
  FROM counts
)
SELECT board, rank, author, count FROM ranked WHERE rank <= 25
