WITH missing AS (
    UNPIVOT (
        SELECT count(CASE WHEN COLUMNS(*) IS NULL THEN 1
                          WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
                          THEN 1 END)
        FROM plays
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
),
described AS (
    SELECT row_number() OVER ()::INT AS position, column_name, column_type FROM (DESCRIBE plays)
)
SELECT position, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
            WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       null_count, 100 * null_count / (SELECT nullif(count(*), 0) FROM plays) AS null_pct
FROM described JOIN missing USING (column_name)
