WITH cur AS ({current})
SELECT m.id, m.parent_message_id, p.owner_user_id AS parent_owner_user_id,
       p.owner_user_name AS parent_owner_user_name, p.content AS parent_content
FROM cur m LEFT JOIN cur p ON m.parent_message_id = p.id
