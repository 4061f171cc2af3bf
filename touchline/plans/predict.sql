-- Every distinct situation with its features as given, predictions and strategy.
-- with: network_scores
SELECT r.situation_id, r.stamina, r.distance_goal, r.nearby_defenders, r.passing_accuracy, r.match_minute,
       s.pred_pass_success, s.pred_goal_probability, s.pred_fatigue_risk, s.recommended_strategy
FROM scored s JOIN (SELECT DISTINCT ON (situation_id) * FROM situations) r USING (situation_id)
