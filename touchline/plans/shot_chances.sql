-- The model's goal probability of every recorded shot, with the shooter.
-- with: event_situations
, score_in AS (
    SELECT CAST(match_id AS VARCHAR) || ':' || CAST(seq AS VARCHAR) AS k,
           stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute
    FROM esit WHERE event_type IN ('shot_goal', 'shot_wide', 'shot_blocked')
)
-- include: network_layers
SELECT e.match_id, e.team, e.number, o.pred_goal_probability
FROM esit e JOIN scored_in o ON o.k = CAST(e.match_id AS VARCHAR) || ':' || CAST(e.seq AS VARCHAR)
