-- Rows of bronze, of silver (distinct plausible vehicle and raw timestamp) and
-- of the closed gold windows over that silver.
WITH silver AS (
    SELECT DISTINCT vehicle_id, "timestamp"
    FROM bronze_pings
    WHERE speed < 200
), timed AS (
    SELECT vehicle_id,
           CASE WHEN "timestamp" >= 0 AND "timestamp" < 253402300800 AND NOT isnan("timestamp")
                THEN floor("timestamp") END AS second
    FROM silver
), windows AS (
    SELECT DISTINCT vehicle_id, floor(second / 60) AS minute
    FROM timed
    WHERE second IS NOT NULL
), cutoff AS (
    SELECT max(second) - 10 AS watermark FROM timed
)
SELECT 'bronze' AS layer, count(*) AS row_count FROM bronze_pings
UNION ALL
SELECT 'silver', count(*) FROM silver
UNION ALL
SELECT 'gold', count(*) FROM windows JOIN cutoff ON (windows.minute + 1) * 60 <= cutoff.watermark
