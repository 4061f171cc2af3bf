-- Predicted pass probability against labelled success rate, by tenths, per model.
-- with: latest_predictions
SELECT model_id, CAST(least(9, floor(pred_pass_success * 10e0)) AS INTEGER) AS bucket, count(*) AS rows,
    avg(pred_pass_success) AS mean_pred, avg(pass_success) AS success_rate
FROM scored GROUP BY ALL
