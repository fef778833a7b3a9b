SELECT * FROM {{unseen_entries}}
