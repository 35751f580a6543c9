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
xs AS (SELECT CAST(ArrDelay AS DOUBLE) AS x FROM flights),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) * pow(count(*), -0.2) AS h FROM xs),
grid AS (SELECT CAST(j AS INTEGER) AS point, lo + j * (hi - lo) / 299 AS g, n, h FROM st, range(300) t(j)
         WHERE n >= 2 AND h > 0)
SELECT point, g AS x, sum(exp(-0.5 * ((g - x) / h) * ((g - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid, xs GROUP BY point, g, n, h
