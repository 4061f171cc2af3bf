-- Predictions and strategy of the stored model for every distinct situation.
-- with: network_scores
SELECT situation_id, 'press-net-2027-02' AS model_id, pred_pass_success, pred_goal_probability, pred_fatigue_risk,
       recommended_strategy
FROM scored
