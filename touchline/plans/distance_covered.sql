-- Distance between consecutive placed rows per player.
-- with: tracking_clean
SELECT match_id, team, number, count(*) AS rows,
    coalesce(sum(sqrt((x - px) * (x - px) + (y - py) * (y - py))), 0e0) AS distance
FROM (
    SELECT *, lag(x) OVER w AS px, lag(y) OVER w AS py
    FROM placed WINDOW w AS (PARTITION BY match_id, team, number ORDER BY frame_id)
) t GROUP BY ALL
