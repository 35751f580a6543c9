WITH csv AS (SELECT * FROM csv_lines WHERE file_path LIKE '%.csv'),
headers AS (
  SELECT file_path, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:len(x)-1], '""', '"') ELSE x END) AS names FROM csv WHERE line_no = 1
),
first_line AS (
  SELECT file_path, arg_min(line, line_no) AS sample FROM csv WHERE line_no > 1 GROUP BY file_path
),
cols AS (
  SELECT h.file_path, h.names,
         CASE WHEN f.sample IS NOT NULL THEN list_transform(regexp_extract_all(',' || f.sample, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN replace(x[2:len(x)-1], '""', '"') ELSE x END) END AS s
  FROM headers h LEFT JOIN first_line f ON h.file_path = f.file_path
),
exploded AS (SELECT file_path, names, s, unnest(generate_series(1, len(names))) AS i FROM cols)
SELECT file_path, CAST(i AS INTEGER) AS position, names[i] AS column_name,
       CASE WHEN s IS NOT NULL AND i <= len(s) THEN s[i] END AS sample_value,
       names[i] IN ('DayOfWeek', 'FlightDate', 'UniqueCarrier', 'FlightNum', 'Origin', 'Dest', 'CRSDepTime', 'DepTime', 'DepDelay', 'CRSArrTime', 'ArrTime', 'ArrDelay', 'Cancelled', 'Diverted') AS kept
FROM exploded
