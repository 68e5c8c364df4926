WITH {feed_events}
SELECT seq, pos::INT AS pos, id, event_type::INT AS event_type, message_id FROM typed
WHERE id IS NOT NULL AND time_stamp IS NOT NULL AND message_id IS NOT NULL
  AND event_type IN (1, 2, 6, 8, 10, 18, 19, 20)
