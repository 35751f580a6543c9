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
legs AS (
  SELECT CASE WHEN CRSDepTime < 1200 THEN 'first' ELSE 'second' END AS half,
         Origin, Dest, FlightDate, UniqueCarrier || ' ' || FlightNum AS Flight, CRSDepTime, ArrDelay
  FROM flights
  WHERE FlightDate BETWEEN DATE '2008-01-01' AND DATE '2008-12-31' AND CRSDepTime <> 1200
),
best AS (
  SELECT * FROM legs
  QUALIFY ArrDelay = min(ArrDelay) OVER (PARTITION BY half, Origin, Dest, FlightDate)
)
SELECT half, Origin, Dest, FlightDate, min(ArrDelay) AS MinArrDelay FROM legs GROUP BY half, Origin, Dest, FlightDate
