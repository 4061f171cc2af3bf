-- Opponent nearest the point 55% along each pass option.
-- with: pass_option_rows
SELECT match_id, frame_id, team, number, option_number, point_x, point_y, interceptor_number, interceptor_distance
FROM (
    SELECT p.*, o.number AS interceptor_number,
        sqrt((o.x - p.point_x) * (o.x - p.point_x) + (o.y - p.point_y) * (o.y - p.point_y)) AS interceptor_distance,
        row_number() OVER (PARTITION BY p.match_id, p.frame_id, p.team, p.number, p.option_number
            ORDER BY sqrt((o.x - p.point_x) * (o.x - p.point_x) + (o.y - p.point_y) * (o.y - p.point_y)) NULLS LAST,
                     o.roster_order NULLS LAST, o.number) AS rn
    FROM (SELECT *, cx + 0.55e0 * (ox - cx) AS point_x, cy + 0.55e0 * (oy - cy) AS point_y FROM options) p
    LEFT JOIN placed_ro o ON o.match_id = p.match_id AND o.frame_id = p.frame_id AND o.team <> p.team
) t WHERE rn = 1
