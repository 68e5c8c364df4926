WITH cur AS ({current}),
gone AS (SELECT [7, 1000002, 1000009] AS users)
SELECT id, CASE WHEN owned THEN NULL ELSE content END AS content, CASE WHEN owned THEN 0 ELSE owner_user_id END AS owner_user_id,
       CASE WHEN owned THEN 'unknown' ELSE owner_user_name END AS owner_user_name, parent_message_id, edited, edits,
       CASE WHEN changed THEN NULL ELSE editor_user_id END AS editor_user_id,
       CASE WHEN changed THEN NULL ELSE editor_user_name END AS editor_user_name,
       stars, starred, starred_by_you, pinned, pins,
       list_filter(pinner_user_ids, lambda p: NOT coalesce(list_contains(users, p), false)) AS pinner_user_ids,
       list_filter(pinner_user_names, lambda n, i: NOT coalesce(list_contains(users, pinner_user_ids[i]), false)) AS pinner_user_names
FROM (SELECT *, coalesce(list_contains(users, owner_user_id), false) AS owned,
             coalesce(list_contains(users, editor_user_id), false) AS changed FROM cur, gone)
