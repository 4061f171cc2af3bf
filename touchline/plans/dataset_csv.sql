-- The labelled training rows as written to CSV.
-- with: training_split
SELECT * FROM train_rows
