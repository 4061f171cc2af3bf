-- Confusion counts of the pass output, per model.
-- with: latest_predictions
SELECT model_id, tp, tn, fp, fn FROM evaluated
