WITH frames AS (
  SELECT DISTINCT seq, room_id, received_at, payload FROM activity_frames
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
),
entries AS (
  SELECT *, json_extract(payload::JSON, '$."r' || room_id::VARCHAR || '"') AS entry FROM frames
)
SELECT seq, room_id, received_at, payload FROM entries
WHERE entry IS NOT NULL AND json_type(entry) <> 'NULL'
  AND NOT (json_type(entry) = 'OBJECT' AND len(json_keys(entry)) = 0)
