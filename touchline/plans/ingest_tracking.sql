-- One placed row per tracking key, earliest received.
-- with: tracking_clean
SELECT match_id, frame_id, ts, elapsed, team, number, x, y, stamina, has_ball, received_ts FROM placed
