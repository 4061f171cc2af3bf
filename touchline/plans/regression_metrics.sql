-- Mean squared and absolute error over the three outputs, per model.
-- with: latest_predictions
SELECT model_id, rows, mse, mae FROM evaluated
