-- Exact stratified 80/20 split of the training rows.
-- with: training_split
SELECT situation_id, pass_success, split FROM split
