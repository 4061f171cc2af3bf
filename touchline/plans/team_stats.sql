-- Counted passes, shots, wide shots and turnovers per match and side.
-- with: events_clean
SELECT match_id, team, passes, shots, wide, turnovers FROM report
