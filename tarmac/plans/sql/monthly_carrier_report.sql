WITH flights AS (
  SELECT *, CAST(date_trunc('month', TRY_CAST(FlightDate AS DATE)) AS DATE) AS first_day,
         coalesce(Cancelled = 0 AND Diverted = 0
           AND DayOfWeek IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL
           AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL
           AND DepDelay IS NOT NULL AND CRSArrTime IS NOT NULL AND ArrTime IS NOT NULL
           AND ArrDelay IS NOT NULL AND UniqueCarrier IS NOT NULL, false) AS usable
  FROM ontime_raw
), months AS (
  SELECT UniqueCarrier, first_day AS month, count(*) AS scheduled,
         count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
         count(*) FILTER (WHERE Diverted = 1) AS diverted,
         count(*) FILTER (WHERE usable) AS clean,
         avg(ArrDelay) FILTER (WHERE usable) AS avg_arr_delay
  FROM flights WHERE first_day IS NOT NULL GROUP BY UniqueCarrier, first_day
)
SELECT m.*, m.avg_arr_delay - p.avg_arr_delay AS change
FROM months m LEFT JOIN months p
  ON p.UniqueCarrier = m.UniqueCarrier AND p.month + INTERVAL 1 MONTH = m.month
