-- Accuracy, precision and recall of the pass output, per model.
-- with: latest_predictions
SELECT model_id, accuracy, precision, recall FROM evaluated
