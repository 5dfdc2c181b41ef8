-- Bronze pings with a present speed below 200.
SELECT vehicle_id, latitude, longitude, speed, "timestamp", ingestion_time
FROM bronze_pings
WHERE speed < 200
