-- Nearest opponent per carrier row; ties to roster order (missing last), then number.
-- with: tracking_clean
SELECT match_id, frame_id, team, number, opponent_number, distance FROM (
    SELECT c.match_id, c.frame_id, c.team, c.number, o.number AS opponent_number,
        sqrt((o.x - c.x) * (o.x - c.x) + (o.y - c.y) * (o.y - c.y)) AS distance,
        row_number() OVER (PARTITION BY c.match_id, c.frame_id, c.team, c.number
            ORDER BY sqrt((o.x - c.x) * (o.x - c.x) + (o.y - c.y) * (o.y - c.y)) NULLS LAST,
                     o.roster_order NULLS LAST, o.number) AS rn
    FROM carriers c LEFT JOIN placed_ro o
      ON o.match_id = c.match_id AND o.frame_id = c.frame_id AND o.team <> c.team
) t WHERE rn = 1
