WITH t AS (
  SELECT Year, Month, DayofMonth, DayOfWeek, TRY_CAST(FlightDate AS DATE) AS FlightDate,
         UniqueCarrier, AirlineID, Origin, Dest, CRSDepTime, CAST(DepTime AS INTEGER) AS DepTime,
         DepDelay, DepDelayMinutes, CRSArrTime, CAST(ArrTime AS INTEGER) AS ArrTime,
         ArrDelay, ArrDelayMinutes
  FROM ontime_raw
  WHERE Cancelled = 0 AND Diverted = 0
)
SELECT * FROM t
WHERE Year IS NOT NULL AND Month IS NOT NULL AND DayofMonth IS NOT NULL AND DayOfWeek IS NOT NULL
  AND FlightDate IS NOT NULL AND UniqueCarrier IS NOT NULL AND AirlineID IS NOT NULL
  AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL
  AND DepDelay IS NOT NULL AND DepDelayMinutes IS NOT NULL AND CRSArrTime IS NOT NULL
  AND ArrTime IS NOT NULL AND ArrDelay IS NOT NULL AND ArrDelayMinutes IS NOT NULL
