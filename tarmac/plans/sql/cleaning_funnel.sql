SELECT SourceFile,
       count(*) AS rows_read,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0) AS rows_completed,
       count(*) FILTER (WHERE Cancelled = 0 AND Diverted = 0
         AND DayOfWeek IS NOT NULL AND TRY_CAST(FlightDate AS DATE) IS NOT NULL
         AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL
         AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL
         AND DepDelay IS NOT NULL AND CRSArrTime IS NOT NULL AND ArrTime IS NOT NULL
         AND ArrDelay IS NOT NULL) AS rows_clean
FROM ontime_raw
GROUP BY SourceFile
