WITH cur AS ({current})
SELECT owner_user_id, owner_user_name, content, id FROM cur
