WITH fields AS (
  SELECT file_path, line_no, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:len(x)-1], '""', '"') ELSE x END) AS f
  FROM csv_lines
  WHERE file_path LIKE '%.csv'
),
headers AS (SELECT file_path, f AS names FROM fields WHERE line_no = 1),
data AS (
  SELECT d.file_path, d.line_no, d.f, h.names
  FROM fields d JOIN headers h ON d.file_path = h.file_path
  WHERE d.line_no > 1 AND len(d.f) = len(h.names)
),
records AS (
  SELECT file_path, line_no,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'Year')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'Year')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'Year')], '') AS DOUBLE) AS INTEGER) END AS Year,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'Month')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'Month')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'Month')], '') AS DOUBLE) AS INTEGER) END AS Month,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'DayofMonth')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'DayofMonth')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'DayofMonth')], '') AS DOUBLE) AS INTEGER) END AS DayofMonth,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'DayOfWeek')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'DayOfWeek')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'DayOfWeek')], '') AS DOUBLE) AS INTEGER) END AS DayOfWeek,
         CASE WHEN regexp_full_match(NULLIF(f[list_position(names, 'FlightDate')], ''), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(NULLIF(f[list_position(names, 'FlightDate')], '') AS DATE) END AS FlightDate,
         NULLIF(f[list_position(names, 'UniqueCarrier')], '') AS UniqueCarrier,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'AirlineID')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'AirlineID')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'AirlineID')], '') AS DOUBLE) AS INTEGER) END AS AirlineID,
         NULLIF(f[list_position(names, 'TailNum')], '') AS TailNum,
         NULLIF(f[list_position(names, 'FlightNum')], '') AS FlightNum,
         NULLIF(f[list_position(names, 'Origin')], '') AS Origin,
         NULLIF(f[list_position(names, 'OriginCityName')], '') AS OriginCityName,
         NULLIF(f[list_position(names, 'Dest')], '') AS Dest,
         NULLIF(f[list_position(names, 'DestCityName')], '') AS DestCityName,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'CRSDepTime')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'CRSDepTime')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'CRSDepTime')], '') AS DOUBLE) AS INTEGER) END AS CRSDepTime,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'DepTime')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'DepTime')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'DepTime')], '') AS DOUBLE) AS INTEGER) END AS DepTime,
         TRY_CAST(NULLIF(f[list_position(names, 'DepDelay')], '') AS DOUBLE) AS DepDelay,
         TRY_CAST(NULLIF(f[list_position(names, 'DepDelayMinutes')], '') AS DOUBLE) AS DepDelayMinutes,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'CRSArrTime')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'CRSArrTime')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'CRSArrTime')], '') AS DOUBLE) AS INTEGER) END AS CRSArrTime,
         CASE WHEN TRY_CAST(NULLIF(f[list_position(names, 'ArrTime')], '') AS DOUBLE) = floor(TRY_CAST(NULLIF(f[list_position(names, 'ArrTime')], '') AS DOUBLE)) THEN TRY_CAST(TRY_CAST(NULLIF(f[list_position(names, 'ArrTime')], '') AS DOUBLE) AS INTEGER) END AS ArrTime,
         TRY_CAST(NULLIF(f[list_position(names, 'ArrDelay')], '') AS DOUBLE) AS ArrDelay,
         TRY_CAST(NULLIF(f[list_position(names, 'ArrDelayMinutes')], '') AS DOUBLE) AS ArrDelayMinutes,
         TRY_CAST(NULLIF(f[list_position(names, 'Cancelled')], '') AS DOUBLE) AS Cancelled,
         NULLIF(f[list_position(names, 'CancellationCode')], '') AS CancellationCode,
         TRY_CAST(NULLIF(f[list_position(names, 'Diverted')], '') AS DOUBLE) AS Diverted,
         TRY_CAST(NULLIF(f[list_position(names, 'Distance')], '') AS DOUBLE) AS Distance
  FROM data
)
SELECT file_path, DayOfWeek, FlightDate, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepTime, DepDelay, CRSArrTime, ArrTime, ArrDelay
FROM records
WHERE Cancelled = 0 AND Diverted = 0 AND DayOfWeek IS NOT NULL AND FlightDate IS NOT NULL AND UniqueCarrier IS NOT NULL AND FlightNum IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL AND CRSDepTime IS NOT NULL AND DepTime IS NOT NULL AND DepDelay IS NOT NULL AND CRSArrTime IS NOT NULL AND ArrTime IS NOT NULL AND ArrDelay IS NOT NULL
