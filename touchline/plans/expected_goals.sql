-- Shots, goals and summed model goal probability per match and side.
-- with: event_situations
, score_in AS (
    SELECT CAST(match_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS k,
           stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute
    FROM esit WHERE event_type IN ('shot_goal', 'shot_wide', 'shot_blocked')
)
-- include: network_layers
SELECT e.match_id, e.team, count(*) AS shots, count(*) FILTER (WHERE e.event_type = 'shot_goal') AS goals,
    coalesce(sum(o.pred_goal_probability), 0e0) AS xg,
    count(*) FILTER (WHERE o.pred_goal_probability IS NULL) AS unscored_shots
FROM esit e LEFT JOIN scored_in o ON o.k = CAST(e.match_id AS VARCHAR) || ':' || CAST(e.seq AS VARCHAR)
WHERE e.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked')
GROUP BY e.match_id, e.team
