-- Opponents within 155 px (inclusive) per placed row.
-- with: tracking_clean
SELECT match_id, frame_id, team, number, nearby_defenders FROM feats
