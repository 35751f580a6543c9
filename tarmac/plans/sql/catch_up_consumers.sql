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
partitions AS (SELECT topic_partition, min(topic_offset) AS first_offset FROM flight_messages GROUP BY topic_partition),
positions AS (SELECT consumer_group, topic_partition, min(committed_offset) AS committed FROM topic_offsets GROUP BY ALL),
starts AS (
  SELECT g.consumer_group, p.topic_partition, coalesce(o.committed, p.first_offset) AS start_offset
  FROM (SELECT DISTINCT consumer_group FROM topic_offsets) g CROSS JOIN partitions p
  LEFT JOIN positions o ON o.consumer_group = g.consumer_group AND o.topic_partition = p.topic_partition
)
SELECT s.consumer_group, s.topic_partition, s.start_offset,
       count(*) FILTER (d.topic_offset IS NOT NULL AND d.reason IS NULL) AS accepted,
       count(*) FILTER (d.reason IS NOT NULL) AS rejected,
       coalesce(max(d.topic_offset) + 1, s.start_offset) AS next_offset
FROM starts s LEFT JOIN decoded d ON d.topic_partition = s.topic_partition AND d.topic_offset >= s.start_offset
GROUP BY s.consumer_group, s.topic_partition, s.start_offset
