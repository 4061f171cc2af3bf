-- One row per (carrier, option).
-- with: pass_option_rows
SELECT match_id, frame_id, team, number, option_number, is_forward, fallback FROM options
