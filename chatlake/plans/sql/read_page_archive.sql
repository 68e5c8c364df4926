WITH p AS (
  SELECT url, seq, entity_id, body,
         CASE WHEN starts_with(url, 'https://chat.example.net') THEN substr(url, length('https://chat.example.net') + 1) ELSE url END AS path
  FROM page_captures
)
SELECT url, seq, entity_id, body,
  CASE
    WHEN regexp_matches(path, '^/transcript/[0-9]+$') THEN 'transcript_landing'
    WHEN starts_with(path, '/transcript/') THEN 'transcript'
    WHEN regexp_matches(path, '^/messages/[0-9]+/history$') THEN 'history'
    WHEN regexp_matches(path, '^/users/[0-9]+$') THEN 'profile'
    WHEN regexp_matches(path, '^/rooms/info/[0-9]+$') THEN 'room_info'
    WHEN regexp_matches(path, '^/rooms/pingable/[0-9]+$') THEN 'pingable'
    WHEN regexp_matches(path, '^/rooms/[0-9]+$') THEN 'present'
    ELSE 'other'
  END AS kind
FROM p
