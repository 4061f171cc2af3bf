-- Features, model scores and strategy at every decision moment of possession spells.
-- with: decision_scores
SELECT match_id, frame_id, team, number, stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute,
       pred_pass_success, pred_goal_probability, pred_fatigue_risk, recommended_strategy
FROM decided
