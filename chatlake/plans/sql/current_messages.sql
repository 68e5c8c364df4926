-- Current version of every stored message: the row with the largest load_seq per id.
SELECT * FROM message_docs QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_seq DESC) = 1
