-- The rows of the newest registry extract.
SELECT user_id, name, address, created_at, snapshot_date
FROM users_extracts
WHERE snapshot_date = (SELECT max(snapshot_date) FROM users_extracts)
