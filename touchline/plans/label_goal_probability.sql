-- Clipped logistic goal probability per distinct situation.
-- with: labelled_situations
SELECT situation_id, goal_probability FROM labelled
