-- Five model features of every placed carrier row.
-- with: tracking_clean
SELECT match_id, frame_id, team, number, stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute
FROM feats WHERE has_ball
