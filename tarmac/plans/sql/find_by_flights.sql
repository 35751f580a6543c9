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
),
l AS (
  SELECT Origin AS l_Origin, Dest AS l_Dest, Flight AS l_Flight,
         lpad(CAST(CRSDepTime // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(CRSDepTime % 100 AS VARCHAR), 2, '0')
           || ' ' || strftime(FlightDate, '%d/%m/%Y') AS l_CRSDep,
         ArrDelay AS l_ArrDelay, FlightDate AS l_Date
  FROM best WHERE half = 'first' AND CRSDepTime <> 2400
),
r AS (
  SELECT Origin AS r_Origin, Dest AS r_Dest, Flight AS r_Flight,
         lpad(CAST(CRSDepTime // 100 AS VARCHAR), 2, '0') || ':' || lpad(CAST(CRSDepTime % 100 AS VARCHAR), 2, '0')
           || ' ' || strftime(FlightDate, '%d/%m/%Y') AS r_CRSDep,
         ArrDelay AS r_ArrDelay, FlightDate AS r_Date
  FROM best WHERE half = 'second' AND CRSDepTime <> 2400
),
trips AS (
  SELECT l_Origin, l_Dest, l_Flight, l_CRSDep, l_ArrDelay,
         r_Origin, r_Dest, r_Flight, r_CRSDep, r_ArrDelay, l_ArrDelay + r_ArrDelay AS TotDelay, l_Date
  FROM l JOIN r ON l_Dest = r_Origin AND r_Date = l_Date + INTERVAL 2 DAY
)
SELECT q.request_id, t.l_Origin, t.l_Dest, t.l_Flight, t.l_CRSDep, t.l_ArrDelay, t.r_Origin, t.r_Dest, t.r_Flight, t.r_CRSDep, t.r_ArrDelay, t.TotDelay
FROM trip_requests q JOIN trips t
  ON t.l_Flight = q.first_flight AND t.l_CRSDep = q.first_dep
 AND (q.second_flight IS NULL OR t.r_Flight = q.second_flight)
WHERE q.first_flight IS NOT NULL
