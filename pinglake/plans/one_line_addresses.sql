-- Registry addresses with each line feed replaced by a comma and a space.
SELECT user_id, replace(address, chr(10), ', ') AS address
FROM users
