-- Latest logged prediction per (situation_id, model_id), NaN outputs turned to null, matched to labels.
-- with: labelled_situations
, preds AS (
    SELECT situation_id, model_id,
        CASE WHEN isnan(CAST(CAST(pred_pass_success AS VARCHAR) AS DOUBLE)) THEN NULL ELSE pred_pass_success END AS pred_pass_success,
        CASE WHEN isnan(CAST(CAST(pred_goal_probability AS VARCHAR) AS DOUBLE)) THEN NULL ELSE pred_goal_probability END AS pred_goal_probability,
        CASE WHEN isnan(CAST(CAST(pred_fatigue_risk AS VARCHAR) AS DOUBLE)) THEN NULL ELSE pred_fatigue_risk END AS pred_fatigue_risk
    FROM (
        SELECT *, row_number() OVER (PARTITION BY situation_id, model_id
                                     ORDER BY scored_ts DESC, pred_pass_success ASC NULLS LAST) AS rn
        FROM prediction_log
    ) r WHERE rn = 1
),
scored AS (
    SELECT p.*, l.pass_success, l.goal_probability, l.fatigue_risk,
        CASE WHEN p.pred_pass_success >= 0.5e0 THEN 1 ELSE 0 END AS cls
    FROM preds p JOIN labelled l USING (situation_id)
    WHERE p.pred_pass_success IS NOT NULL AND p.pred_goal_probability IS NOT NULL AND p.pred_fatigue_risk IS NOT NULL
      AND l.pass_success IS NOT NULL AND l.goal_probability IS NOT NULL AND l.fatigue_risk IS NOT NULL
),
evaluation AS (
    SELECT model_id, count(*) AS rows,
        avg(((pred_pass_success - pass_success) ^ 2 + (pred_goal_probability - goal_probability) ^ 2
             + (pred_fatigue_risk - fatigue_risk) ^ 2) / 3e0) AS mse,
        avg((abs(pred_pass_success - pass_success) + abs(pred_goal_probability - goal_probability)
             + abs(pred_fatigue_risk - fatigue_risk)) / 3e0) AS mae,
        count(*) FILTER (WHERE cls = 1 AND pass_success = 1) AS tp,
        count(*) FILTER (WHERE cls = 0 AND pass_success = 0) AS tn,
        count(*) FILTER (WHERE cls = 1 AND pass_success = 0) AS fp,
        count(*) FILTER (WHERE cls = 0 AND pass_success = 1) AS fn
    FROM scored GROUP BY model_id
),
evaluated AS (
    SELECT *,
        CASE WHEN rows > 0 THEN (tp + tn) / rows ELSE 0e0 END AS accuracy,
        CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0e0 END AS precision,
        CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0e0 END AS recall
    FROM evaluation
)
{body}
