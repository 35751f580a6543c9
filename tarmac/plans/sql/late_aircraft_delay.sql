WITH flights AS (
  SELECT *, row_number() OVER () AS id FROM (
    SELECT TailNum, DayOfWeek, TRY_CAST(FlightDate AS DATE) AS FlightDate, UniqueCarrier, FlightNum,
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
inbound AS (
  SELECT f.id, arg_max(i.ArrDelay, (i.CRSDepTime, i.ArrDelay)) AS arrived
  FROM flights f JOIN flights i ON i.TailNum = f.TailNum AND i.FlightDate = f.FlightDate AND i.Dest = f.Origin AND i.CRSDepTime < f.CRSDepTime
  WHERE f.TailNum <> '' AND f.TailNum NOT LIKE '-%'
  GROUP BY f.id
)
SELECT f.Origin, f.UniqueCarrier, count(*) AS flights, count(i.id) AS turns, sum(greatest(f.DepDelay, 0)) AS late_minutes,
       coalesce(sum(greatest(least(i.arrived, f.DepDelay), 0)) FILTER (i.id IS NOT NULL), 0.0) AS inherited_minutes
FROM flights f LEFT JOIN inbound i ON i.id = f.id
GROUP BY f.Origin, f.UniqueCarrier
