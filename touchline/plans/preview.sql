-- First five complete generated situations by id, with labels.
-- with: labelled_situations
SELECT situation_id, stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute,
       pass_success, goal_probability, fatigue_risk
FROM labelled
WHERE source = 'generated' AND stamina IS NOT NULL AND distance_goal IS NOT NULL AND nearby_defenders IS NOT NULL
  AND passing_accuracy IS NOT NULL AND match_minute IS NOT NULL
ORDER BY situation_id
LIMIT 5
