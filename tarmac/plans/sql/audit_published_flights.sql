WITH raw AS (
  SELECT topic_partition, topic_offset, decode(value) AS v FROM flight_messages
),
objects AS (
  SELECT topic_partition, topic_offset, v,
         CASE WHEN v IS NOT NULL AND json_valid(v) AND json_type(v) = 'OBJECT' THEN v END AS j
  FROM raw
),
parsed AS (
  SELECT topic_partition, topic_offset, v, json_keys(j) AS keys,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.DayOfWeek'), '\s*[+-]?\d+(\.0*)?\s*') THEN TRY_CAST(TRY_CAST(trim(json_extract_string(j, '$.DayOfWeek')) AS DOUBLE) AS INTEGER) END AS DayOfWeek,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.FlightDate'), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(json_extract_string(j, '$.FlightDate') AS DATE) END AS FlightDate,
         NULLIF(json_extract_string(j, '$.UniqueCarrier'), '') AS UniqueCarrier,
         NULLIF(json_extract_string(j, '$.FlightNum'), '') AS FlightNum,
         NULLIF(json_extract_string(j, '$.Origin'), '') AS Origin,
         NULLIF(json_extract_string(j, '$.Dest'), '') AS Dest,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.CRSDepTime'), '\s*[+-]?\d+(\.0*)?\s*') THEN TRY_CAST(TRY_CAST(trim(json_extract_string(j, '$.CRSDepTime')) AS DOUBLE) AS INTEGER) END AS CRSDepTime,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.DepTime'), '\s*[+-]?\d+(\.0*)?\s*') THEN TRY_CAST(TRY_CAST(trim(json_extract_string(j, '$.DepTime')) AS DOUBLE) AS INTEGER) END AS DepTime,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.DepDelay'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.DepDelay')) AS DOUBLE) END AS DepDelay,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.CRSArrTime'), '\s*[+-]?\d+(\.0*)?\s*') THEN TRY_CAST(TRY_CAST(trim(json_extract_string(j, '$.CRSArrTime')) AS DOUBLE) AS INTEGER) END AS CRSArrTime,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.ArrTime'), '\s*[+-]?\d+(\.0*)?\s*') THEN TRY_CAST(TRY_CAST(trim(json_extract_string(j, '$.ArrTime')) AS DOUBLE) AS INTEGER) END AS ArrTime,
         CASE WHEN regexp_full_match(json_extract_string(j, '$.ArrDelay'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN TRY_CAST(trim(json_extract_string(j, '$.ArrDelay')) AS DOUBLE) END AS ArrDelay
  FROM objects
),
decoded AS (
  SELECT *,
         CASE WHEN v IS NULL THEN 'null_value'
              WHEN keys IS NULL THEN 'bad_json'
              WHEN NOT list_has_all(keys, ['DayOfWeek', 'FlightDate', 'UniqueCarrier', 'FlightNum', 'Origin', 'Dest', 'CRSDepTime', 'DepTime', 'DepDelay', 'CRSArrTime', 'ArrTime', 'ArrDelay']) THEN 'missing_field'
              WHEN DayOfWeek IS NULL OR FlightDate IS NULL OR UniqueCarrier IS NULL OR FlightNum IS NULL OR Origin IS NULL OR Dest IS NULL OR CRSDepTime IS NULL OR DepTime IS NULL OR DepDelay IS NULL OR CRSArrTime IS NULL OR ArrTime IS NULL OR ArrDelay IS NULL THEN 'bad_value'
         END AS reason
  FROM parsed
),
accepted AS (
  SELECT topic_partition, topic_offset, DayOfWeek, FlightDate, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepTime, DepDelay, CRSArrTime, ArrTime, ArrDelay FROM decoded WHERE reason IS NULL
),
flights AS (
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
sent AS (
  SELECT DayOfWeek, TRY_CAST(printf('2008-%02d-%02d', month(FlightDate), day(FlightDate)) AS DATE) AS FlightDate,
         UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepTime, DepDelay, CRSArrTime, ArrTime, ArrDelay
  FROM flights
),
matched AS (
  SELECT FlightDate, UniqueCarrier, sum(s) AS s, sum(r) AS r
  FROM (SELECT DayOfWeek, FlightDate, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepTime, DepDelay, CRSArrTime, ArrTime, ArrDelay, 1 AS s, 0 AS r FROM sent
        UNION ALL SELECT DayOfWeek, FlightDate, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepTime, DepDelay, CRSArrTime, ArrTime, ArrDelay, 0, 1 FROM accepted) b
  GROUP BY DayOfWeek, FlightDate, UniqueCarrier, FlightNum, Origin, Dest, CRSDepTime, DepTime, DepDelay, CRSArrTime, ArrTime, ArrDelay
)
SELECT FlightDate, UniqueCarrier, CAST(sum(s) AS BIGINT) AS sent, CAST(sum(r) AS BIGINT) AS received,
       CAST(sum(greatest(s - r, 0)) AS BIGINT) AS lost, CAST(sum(greatest(r - s, 0)) AS BIGINT) AS surplus
FROM matched GROUP BY FlightDate, UniqueCarrier
