SELECT seq, url, entity_id, captured_at, body FROM page_captures
