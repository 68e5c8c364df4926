WITH {feed_events},
kept AS (
  SELECT *, event_type IN (1, 2, 6, 8, 10, 18, 19, 20) AS is_message FROM typed
  WHERE id IS NOT NULL AND event_type IS NOT NULL AND time_stamp IS NOT NULL
    AND NOT (event_type IN (1, 2, 6, 8, 10, 18, 19, 20) AND message_id IS NULL)
    AND NOT (event_type IN (3, 4) AND user_id IS NULL)
)
SELECT seq, pos::INT AS pos, id, event_type::INT AS event_type,
  CASE event_type
    WHEN 1 THEN 'message_posted' WHEN 2 THEN 'message_edited' WHEN 3 THEN 'user_entered'
    WHEN 4 THEN 'user_left' WHEN 5 THEN 'room_name_changed' WHEN 6 THEN 'message_starred'
    WHEN 8 THEN 'user_mentioned' WHEN 9 THEN 'message_flagged' WHEN 10 THEN 'message_deleted'
    WHEN 11 THEN 'file_added' WHEN 12 THEN 'moderator_flag' WHEN 13 THEN 'user_settings_changed'
    WHEN 14 THEN 'global_notification' WHEN 15 THEN 'account_level_changed' WHEN 16 THEN 'user_notification'
    WHEN 17 THEN 'invitation' WHEN 18 THEN 'message_reply' WHEN 19 THEN 'message_moved_out'
    WHEN 20 THEN 'message_moved_in' WHEN 21 THEN 'time_break' WHEN 22 THEN 'feed_ticker'
    WHEN 29 THEN 'user_suspended' WHEN 30 THEN 'user_merged' ELSE 'unknown'
  END AS type_name,
  to_timestamp(time_stamp)::TIMESTAMP AS time_stamp, room_id, user_id, user_name, message_id, content,
  CASE WHEN is_message THEN coalesce(raw_edits, 0) ELSE raw_edits END AS message_edits,
  CASE WHEN is_message THEN coalesce(raw_stars, 0) ELSE raw_stars END AS message_stars,
  CASE WHEN is_message THEN coalesce(raw_owner_stars, 0) ELSE raw_owner_stars END AS message_owner_stars,
  CASE WHEN is_message THEN coalesce(show_parent, false) ELSE show_parent END AS show_parent,
  target_user_id, parent_id
FROM kept
