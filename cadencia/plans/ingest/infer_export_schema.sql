WITH split AS (
    SELECT file_id, line_no, line_text,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
               CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
               FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] END AS fields
    FROM export_lines
),
headed AS (
    SELECT *, first(fields) OVER in_file AS header,
           row_number() OVER in_file > 1 AND line_text <> '' AS is_record,
           [CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL',
                                'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND',
                                '1.#QNAN', '-1.#QNAN') THEN f END FOR f IN fields] AS cells
    FROM split
    WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
),
spread AS (
    SELECT *, coalesce(is_record AND len(fields) <= len(header), false) AS counted,
           generate_subscripts(header, 1)::INT AS column_no
    FROM headed
),
tallied AS (
    SELECT file_id, column_no, header[column_no] AS column_name,
           count(*) FILTER (counted) AS records,
           count(cells[column_no]) FILTER (counted) AS non_null_values,
           count(*) FILTER (counted AND regexp_full_match(cells[column_no], '[+-]?\d+')) AS wholes,
           count(*) FILTER (counted AND regexp_full_match(
               cells[column_no], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS decimals
    FROM spread
    GROUP BY ALL
)
SELECT file_id, column_no, column_name,
       CASE WHEN records > 0 AND wholes = records THEN 'bigint'
            WHEN decimals = non_null_values THEN 'double' ELSE 'string' END AS data_type,
       non_null_values
FROM tallied
