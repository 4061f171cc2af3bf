-- Scaled distance to the attacked goal line per placed row.
-- with: tracking_clean
SELECT match_id, frame_id, team, number, distance_goal FROM feats
