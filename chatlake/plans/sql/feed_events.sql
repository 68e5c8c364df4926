-- Events of the watched room in each distinct frame, with typed wire fields (fragment).
frames AS (
  SELECT DISTINCT seq, room_id, payload FROM activity_frames
  WHERE json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
),
entries AS (
  SELECT seq, json_extract(payload::JSON, '$."r' || room_id::VARCHAR || '".e') AS e FROM frames
),
elements AS (
  SELECT seq, g.i AS pos, json_extract(e, '$[' || g.i::VARCHAR || ']') AS ev
  FROM entries, LATERAL generate_series(0, json_array_length(e)::BIGINT - 1) AS g(i)
  WHERE json_type(e) = 'ARRAY'
),
typed AS (
  SELECT seq, pos,
    CASE WHEN json_type(ev, '$.id') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.id')::BIGINT END AS id,
    CASE WHEN json_type(ev, '$.message_edits') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_edits')::INT END AS raw_edits,
    CASE WHEN json_type(ev, '$.message_stars') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_stars')::INT END AS raw_stars,
    CASE WHEN json_type(ev, '$.message_owner_stars') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_owner_stars')::INT END AS raw_owner_stars,
    CASE WHEN json_type(ev, '$.show_parent') = 'BOOLEAN' THEN (ev ->> '$.show_parent')::BOOLEAN END AS show_parent,
    CASE WHEN json_type(ev, '$.event_type') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.event_type')::BIGINT END AS event_type,
    CASE WHEN json_type(ev, '$.message_id') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_id')::BIGINT END AS message_id,
    CASE WHEN json_type(ev, '$.room_id') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.room_id')::BIGINT END AS room_id,
    CASE WHEN json_type(ev, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.user_id')::BIGINT END AS user_id,
    CASE WHEN json_type(ev, '$.user_name') = 'VARCHAR' THEN ev ->> '$.user_name' END AS user_name,
    CASE WHEN json_type(ev, '$.content') = 'VARCHAR' THEN ev ->> '$.content' END AS content,
    coalesce(CASE WHEN json_type(ev, '$.message_edits') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_edits')::INT END, 0) AS edits,
    coalesce(CASE WHEN json_type(ev, '$.message_stars') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_stars')::INT END, 0) AS stars,
    coalesce(CASE WHEN json_type(ev, '$.message_owner_stars') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.message_owner_stars')::INT END, 0) AS owner_stars,
    CASE WHEN json_type(ev, '$.target_user_id') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.target_user_id')::BIGINT END AS target_user_id,
    CASE WHEN json_type(ev, '$.parent_id') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.parent_id')::BIGINT END AS parent_id,
    CASE WHEN json_type(ev, '$.time_stamp') IN ('BIGINT', 'UBIGINT') THEN (ev ->> '$.time_stamp')::BIGINT END AS time_stamp
  FROM elements
  WHERE json_type(ev) = 'OBJECT' AND len(json_keys(ev)) > 0
)
