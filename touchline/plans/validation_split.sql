-- Fit/validation hold-out of the 'train' rows.
-- with: training_split
SELECT situation_id, CASE WHEN rn <= nfit THEN 'fit' ELSE 'validation' END AS split FROM vranked
