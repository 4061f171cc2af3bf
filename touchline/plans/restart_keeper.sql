-- Per frame and shooting side, the opponent nearest y = 340.
-- with: tracking_clean
SELECT match_id, frame_id, shooting_team, keeper_number, keeper_y FROM (
    SELECT f.match_id, f.frame_id, s.shooting_team, o.number AS keeper_number, o.y AS keeper_y,
        row_number() OVER (PARTITION BY f.match_id, f.frame_id, s.shooting_team
                           ORDER BY abs(o.y - 340e0), o.roster_order NULLS LAST, o.number) AS rn
    FROM (SELECT DISTINCT match_id, frame_id FROM placed) f
    CROSS JOIN (VALUES ('A'), ('B')) s(shooting_team)
    JOIN placed_ro o ON o.match_id = f.match_id AND o.frame_id = f.frame_id AND o.team <> s.shooting_team
) t WHERE rn = 1
