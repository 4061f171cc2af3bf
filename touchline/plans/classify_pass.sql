-- Predicted pass class per latest logged prediction.
-- with: latest_predictions
SELECT situation_id, model_id,
    CASE WHEN pred_pass_success IS NULL THEN NULL WHEN pred_pass_success >= 0.5e0 THEN 1 ELSE 0 END AS pred_class
FROM preds
