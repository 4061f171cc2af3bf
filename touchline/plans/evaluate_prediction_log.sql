-- Full evaluation row per model.
-- with: latest_predictions
SELECT model_id, rows, mse, mae, tp, tn, fp, fn, accuracy, precision, recall FROM evaluated
