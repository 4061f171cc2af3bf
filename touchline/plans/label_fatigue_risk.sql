-- Clipped linear fatigue risk per distinct situation.
-- with: labelled_situations
SELECT situation_id, fatigue_risk FROM labelled
