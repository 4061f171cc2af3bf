-- Placed tracking rows per player and pitch cell of 90 x 80 pixels.
-- with: tracking_clean
, cells AS (
    SELECT match_id, team, number, CAST(least(10, floor((x - 55) / 90)) AS INTEGER) AS cell_x,
        CAST(least(6, floor((y - 70) / 80)) AS INTEGER) AS cell_y, count(*) AS rows, count(*) FILTER (WHERE has_ball) AS ball_rows
    FROM placed GROUP BY ALL
)
SELECT *, rows / sum(rows) OVER (PARTITION BY match_id, team, number) AS share FROM cells
