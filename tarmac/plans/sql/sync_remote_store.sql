WITH flights AS (
  SELECT * FROM (
    SELECT DayOfWeek, TRY_CAST(FlightDate AS DATE) AS FlightDate, UniqueCarrier, FlightNum,
           Origin, Dest, CRSDepTime, CAST(DepTime AS INTEGER) AS DepTime, DepDelay,
           CRSArrTime, CAST(ArrTime AS INTEGER) AS ArrTime, ArrDelay
    FROM ontime_raw
    WHERE Cancelled = 0 AND Diverted = 0
  ) t
  WHERE DayOfWeek IS NOT NULL AND FlightDate IS NOT NULL AND UniqueCarrier IS NOT NULL
    AND FlightNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL
    AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL AND DepDelay IS NOT NULL
    AND CRSArrTime IS NOT NULL AND ArrTime IS NOT NULL AND ArrDelay IS NOT NULL
),
results AS (
  SELECT 'weekday_delay' AS table_name, CAST(DayOfWeek AS VARCHAR) AS item_key, avg(ArrDelay) AS new_value FROM flights GROUP BY DayOfWeek
  UNION ALL SELECT 'route_delay', Origin || '-' || Dest, avg(ArrDelay) FROM flights GROUP BY Origin, Dest
),
stored AS (
  SELECT table_name, item_key, TRY_CAST(max_by(item_value, (updated_at, item_value)) AS DOUBLE) AS old_value
  FROM store_items WHERE table_name IN ('weekday_delay', 'route_delay') GROUP BY ALL
)
SELECT coalesce(r.table_name, s.table_name) AS table_name, coalesce(r.item_key, s.item_key) AS item_key,
       CASE WHEN r.item_key IS NULL THEN 'orphan' WHEN s.item_key IS NULL THEN 'insert'
            WHEN old_value = new_value THEN 'keep' ELSE 'update' END AS action, old_value, new_value
FROM results r FULL JOIN stored s ON r.table_name = s.table_name AND r.item_key = s.item_key
