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
)
SELECT Airport, direction, count(*) AS flights FROM (
  SELECT Origin AS Airport, 'departures' AS direction FROM flights
  UNION ALL
  SELECT Dest AS Airport, 'arrivals' AS direction FROM flights
) m GROUP BY Airport, direction
