-- Row counts of the training data.
-- with: training_split
SELECT CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) - ceil(round(0.2e0 * count(*), 9)) AS BIGINT) AS training_rows,
       CAST(ceil(round(0.2e0 * count(*), 9)) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE pass_success = 1) AS BIGINT) AS pass_success_rows,
       CAST(count(*) FILTER (WHERE pass_success = 0) AS BIGINT) AS pass_failure_rows
FROM train_rows
