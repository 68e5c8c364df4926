WITH frames AS (
  SELECT seq, room_id, try_cast(json_extract(payload, '$."r' || room_id::VARCHAR || '".t') AS BIGINT) AS t,
         json_type(json_extract(payload, '$."r' || room_id::VARCHAR || '".t')) AS t_type
  FROM (SELECT DISTINCT seq, room_id, payload FROM activity_frames)
  WHERE json_valid(payload)
),
rooms AS (SELECT DISTINCT room_id FROM activity_frames)
SELECT r.room_id, (SELECT arg_max(f.t, f.seq) FROM frames f WHERE f.room_id = r.room_id AND f.t_type IN ('BIGINT', 'UBIGINT')) AS cursor
FROM rooms r
