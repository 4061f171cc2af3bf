-- One status line per training run.
SELECT run_id,
    CASE WHEN NOT ok OR json_array_length(json_keys(j)) = 0 THEN 'ANN trained | metrics not found'
         ELSE concat_ws(' | ', 'ANN trained',
            CASE WHEN acc IS NOT NULL THEN printf('accuracy %.1f%%', acc * 100e0) END,
            CASE WHEN n IS NOT NULL THEN printf('data %.0f rows', CAST(n AS DOUBLE)) END,
            CASE WHEN mae IS NOT NULL THEN printf('MAE %.3f', mae) END) END AS summary
FROM (
    SELECT *,
        CAST(json_extract_string(j, '$.pass_accuracy') AS DOUBLE) AS acc,
        CAST(CAST(json_extract_string(j, '$.rows') AS DOUBLE) AS BIGINT) AS n,
        CAST(json_extract_string(j, '$.test_mae') AS DOUBLE) AS mae
    FROM (
        SELECT run_id, model_id, ok, CASE WHEN ok THEN metrics_json END AS j FROM (
            SELECT *, coalesce(json_valid(metrics_json) AND json_type(CASE WHEN json_valid(metrics_json) THEN metrics_json END) = 'OBJECT', false) AS ok
            FROM training_runs) v
    ) a
) t
