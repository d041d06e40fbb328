WITH missing AS (
    UNPIVOT (
        SELECT count(CASE WHEN COLUMNS(*) IS NULL THEN 1
                          WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan'
                          THEN 1 END)
        FROM plays
    ) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name, row_number() OVER (ORDER BY null_count DESC, column_name)::INT AS place,
       null_count, 100 * null_count / (SELECT nullif(count(*), 0) FROM plays) AS null_pct
FROM missing
QUALIFY place <= 29
