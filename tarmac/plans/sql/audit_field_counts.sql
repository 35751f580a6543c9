WITH counted AS (
  SELECT file_path, line_no, len(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n FROM csv_lines
),
headers AS (SELECT file_path, CAST(n AS INTEGER) AS header_fields FROM counted WHERE line_no = 1),
body AS (
  SELECT file_path, CAST(n AS INTEGER) AS fields, count(*) AS lines
  FROM counted WHERE line_no > 1 GROUP BY file_path, n
)
SELECT h.file_path, h.header_fields, b.fields, CAST(coalesce(b.lines, 0) AS BIGINT) AS lines
FROM headers h LEFT JOIN body b ON h.file_path = b.file_path
