-- Carrier rows with four or more opponents within 155 px.
-- with: tracking_clean
SELECT match_id, frame_id, team, number, elapsed, nearby_defenders FROM feats
WHERE has_ball AND nearby_defenders >= 4
