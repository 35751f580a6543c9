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
pop AS (
  SELECT Airport, count(*) AS Movements FROM (
    SELECT Origin AS Airport FROM flights UNION ALL SELECT Dest AS Airport FROM flights
  ) m GROUP BY Airport
),
cand AS (
  SELECT c.x AS xmin, count(*) AS m, 1 + count(*) / sum(ln(p.Movements / c.x)) AS alpha
  FROM (SELECT DISTINCT Movements AS x FROM pop WHERE Movements < (SELECT max(Movements) FROM pop)) c
  JOIN pop p ON p.Movements >= c.x
  GROUP BY c.x
),
dist AS (
  SELECT c.xmin, c.m, c.alpha,
         max(abs((SELECT count(*) FROM pop p WHERE p.Movements >= c.xmin AND p.Movements < v.x) / c.m
                 - (1 - pow(v.x / c.xmin, 1 - c.alpha)))) AS ks_distance
  FROM cand c JOIN (SELECT DISTINCT Movements AS x FROM pop) v ON v.x >= c.xmin
  GROUP BY c.xmin, c.m, c.alpha
),
best AS (SELECT * FROM dist ORDER BY ks_distance, xmin LIMIT 1)
SELECT CAST(xmin AS BIGINT) AS xmin, alpha, ks_distance, CAST(m AS BIGINT) AS n_tail FROM best
