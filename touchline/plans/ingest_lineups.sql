-- One line-up row per player and match with a normalised role.
-- with: tracking_clean
SELECT match_id, team, number, roster_order, role, home_x, home_y, passing_accuracy FROM lu
