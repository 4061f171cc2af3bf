-- Noisy pass label per distinct situation.
-- with: labelled_situations
SELECT situation_id, pass_success FROM labelled
