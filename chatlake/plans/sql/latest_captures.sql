WITH good AS (
  SELECT url, seq, entity_id, captured_at FROM page_captures WHERE body IS NOT NULL AND length(body) > 0
  QUALIFY row_number() OVER (PARTITION BY url ORDER BY seq DESC) = 1
),
counts AS (SELECT url, count(*)::BIGINT AS captures FROM page_captures GROUP BY url)
SELECT c.url, g.seq, g.entity_id, g.captured_at, c.captures FROM counts c LEFT JOIN good g USING (url)
