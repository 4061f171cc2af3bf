-- Count of each recommended strategy per defender count, formula labels in place of predictions.
-- with: labelled_situations
SELECT nearby_defenders, recommended_strategy, count(*) AS situations
FROM (
    SELECT nearby_defenders,
        CASE WHEN fatigue_risk >= 0.74e0 THEN 'Slow tempo and recycle possession'
             WHEN goal_probability >= 0.58e0 THEN 'Shoot'
             WHEN pass_success >= 0.68e0 AND nearby_defenders >= 3 THEN 'Quick one-touch pass'
             WHEN nearby_defenders >= 4 THEN 'Switch play'
             WHEN pass_success >= 0.62e0 THEN 'Forward pass'
             ELSE 'Carry ball into space' END AS recommended_strategy
    FROM labelled
    WHERE stamina IS NOT NULL AND distance_goal IS NOT NULL AND nearby_defenders IS NOT NULL
      AND passing_accuracy IS NOT NULL AND match_minute IS NOT NULL
) t
GROUP BY ALL
