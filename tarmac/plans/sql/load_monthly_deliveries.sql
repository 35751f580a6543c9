WITH flights AS (
  SELECT * FROM (
    SELECT SourceFile, DayOfWeek, TRY_CAST(FlightDate AS DATE) AS FlightDate, UniqueCarrier, FlightNum,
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
parts AS (
  SELECT make_date(CAST(split_part(SourceFile, '_', 3) AS INTEGER), CAST(regexp_extract(SourceFile, '_(\d+)\.csv$', 1) AS INTEGER), 1) AS delivery,
         CAST(date_trunc('month', FlightDate) AS DATE) AS flight_month, count(*) AS added, sum(ArrDelay) AS delay
  FROM flights WHERE regexp_full_match(SourceFile, 'On_Time_\d{4}_([1-9]|1[0-2])\.csv') GROUP BY ALL
),
means AS (
  SELECT *, CAST(sum(added) OVER w AS BIGINT) AS total, sum(delay) OVER w / sum(added) OVER w AS avg_arr_delay
  FROM parts WINDOW w AS (PARTITION BY flight_month ORDER BY delivery)
)
SELECT delivery, flight_month, added, total, avg_arr_delay,
       avg_arr_delay - lag(avg_arr_delay) OVER (PARTITION BY flight_month ORDER BY delivery) AS change
FROM means
