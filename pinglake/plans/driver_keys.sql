-- Stand-in driver key of every distinct non-null vehicle id.
WITH ids AS (
    SELECT DISTINCT vehicle_id, trim(substr(vehicle_id, 3), ' ') AS suffix
    FROM bronze_pings
    WHERE vehicle_id IS NOT NULL
)
SELECT vehicle_id,
       CASE WHEN regexp_full_match(suffix, '[+-]?[0-9]+')
            THEN TRY_CAST(suffix AS INTEGER) % 5 + 1 END AS driver_key
FROM ids
