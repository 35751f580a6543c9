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
flights AS (SELECT * FROM accepted),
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
