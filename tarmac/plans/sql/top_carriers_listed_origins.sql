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
listed AS (
  SELECT Origin FROM (
    SELECT Origin, count(*) AS n FROM flights GROUP BY Origin ORDER BY n DESC, Origin LIMIT 6
  ) b
)
SELECT * FROM (
  SELECT Origin, UniqueCarrier, AvgDepDelay, CAST(rank() OVER (PARTITION BY Origin ORDER BY AvgDepDelay) AS INTEGER) AS rank
  FROM (SELECT Origin, UniqueCarrier, avg(DepDelay) AS AvgDepDelay FROM flights GROUP BY Origin, UniqueCarrier) m
) r
WHERE rank <= 10 AND Origin IN (SELECT Origin FROM listed)
