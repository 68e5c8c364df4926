WITH cur AS ({current})
SELECT id, nullif(regexp_extract(content, 'https?://[^ \t\n\x0B\f\r]+'), '') AS url FROM cur
