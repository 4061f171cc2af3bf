-- Every de-duplicated tracking row with line-up details, side name, direction and valid rules.
-- with: tracking_clean
SELECT u.match_id, u.frame_id, u.team, u.number, u.x, u.y, lu.roster_order, lu.role, lu.passing_accuracy,
    CASE u.team WHEN 'A' THEN 'Red' WHEN 'B' THEN 'Blue' END AS team_name,
    CASE u.team WHEN 'A' THEN 1 WHEN 'B' THEN -1 END AS attack_direction,
    s.target_score, s.passes_per_goal
FROM uniq u LEFT JOIN lu USING (match_id, team, number)
LEFT JOIN setup_valid s ON s.match_id = u.match_id AND s.team = u.team
