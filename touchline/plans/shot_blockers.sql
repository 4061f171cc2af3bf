-- Opponent nearest the shooter at each blocked shot.
-- with: event_situations
SELECT match_id, seq, frame_id, blocker_number, distance FROM (
    SELECT m.match_id, m.seq, m.frame_id, o.number AS blocker_number,
        sqrt((o.x - s.x) * (o.x - s.x) + (o.y - s.y) * (o.y - s.y)) AS distance,
        row_number() OVER (PARTITION BY m.match_id, m.seq
            ORDER BY sqrt((o.x - s.x) * (o.x - s.x) + (o.y - s.y) * (o.y - s.y)) NULLS LAST,
                     o.roster_order NULLS LAST, o.number) AS rn
    FROM matched m
    LEFT JOIN placed s ON s.match_id = m.match_id AND s.frame_id = m.frame_id AND s.team = m.team AND s.number = m.number
    LEFT JOIN placed_ro o ON o.match_id = m.match_id AND o.frame_id = m.frame_id AND o.team <> m.team
    WHERE m.event_type = 'shot_blocked'
) t WHERE rn = 1
