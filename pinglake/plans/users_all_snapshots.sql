-- Every registry extract, stacked.
SELECT user_id, name, address, created_at, snapshot_date
FROM users_extracts
