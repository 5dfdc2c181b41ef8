-- Raw timestamp of every bronze ping with its whole-second UTC event time.
SELECT "timestamp",
       CASE WHEN "timestamp" >= 0 AND "timestamp" < 253402300800 AND NOT isnan("timestamp")
            THEN to_timestamp(floor("timestamp")) END AS event_time
FROM bronze_pings
