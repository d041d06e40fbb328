WITH counted AS (
    SELECT isodow(event_date) AS day_no, histogram(event_hour) AS n
    FROM plays
    WHERE user_country ILIKE '%colombia%'
    GROUP BY day_no
)
SELECT day_of_week, week.day_no,
       n[0]::BIGINT AS h00, n[1]::BIGINT AS h01, n[2]::BIGINT AS h02, n[3]::BIGINT AS h03,
       n[4]::BIGINT AS h04, n[5]::BIGINT AS h05, n[6]::BIGINT AS h06, n[7]::BIGINT AS h07,
       n[8]::BIGINT AS h08, n[9]::BIGINT AS h09, n[10]::BIGINT AS h10, n[11]::BIGINT AS h11,
       n[12]::BIGINT AS h12, n[13]::BIGINT AS h13, n[14]::BIGINT AS h14, n[15]::BIGINT AS h15,
       n[16]::BIGINT AS h16, n[17]::BIGINT AS h17, n[18]::BIGINT AS h18, n[19]::BIGINT AS h19,
       n[20]::BIGINT AS h20, n[21]::BIGINT AS h21, n[22]::BIGINT AS h22, n[23]::BIGINT AS h23
FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4), ('Friday', 5),
             ('Saturday', 6), ('Sunday', 7)) AS week(day_of_week, day_no)
LEFT JOIN counted USING (day_no)
