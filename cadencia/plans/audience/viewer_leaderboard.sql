SELECT user_id, row_number() OVER ranking AS place, count(*) AS plays,
       sum(count(*)) OVER ranking / sum(count(*)) OVER () AS cumulative_share
FROM plays
WHERE user_id <> 'Desconocido'
GROUP BY user_id
WINDOW ranking AS (ORDER BY count(*) DESC, user_id)
