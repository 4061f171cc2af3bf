-- Recommendation per latest logged prediction, using the situation's defender count.
-- with: latest_predictions
SELECT p.situation_id, p.model_id,
    CASE WHEN p.pred_pass_success IS NULL OR p.pred_goal_probability IS NULL OR p.pred_fatigue_risk IS NULL
              OR s.nearby_defenders IS NULL THEN NULL
         WHEN p.pred_fatigue_risk >= 0.74e0 THEN 'Slow tempo and recycle possession'
         WHEN p.pred_goal_probability >= 0.58e0 THEN 'Shoot'
         WHEN p.pred_pass_success >= 0.68e0 AND s.nearby_defenders >= 3 THEN 'Quick one-touch pass'
         WHEN s.nearby_defenders >= 4 THEN 'Switch play'
         WHEN p.pred_pass_success >= 0.62e0 THEN 'Forward pass'
         ELSE 'Carry ball into space' END AS recommended_strategy
FROM preds p LEFT JOIN sit s USING (situation_id)
