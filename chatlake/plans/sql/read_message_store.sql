WITH cur AS ({current})
SELECT id, content, owner_user_id, owner_user_name, parent_message_id, edited, edits, editor_user_id,
       editor_user_name, stars, starred, starred_by_you, pinned, pins, pinner_user_ids, pinner_user_names
FROM cur
