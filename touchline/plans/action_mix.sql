-- Phase and expected action shares of the acting side before each event.
-- with: events_clean
SELECT match_id, seq, team, event_type, phase,
    CASE phase WHEN 'at_target' THEN 0.58e0 WHEN 'building' THEN 0.70e0 ELSE 0.12e0 END AS pass_share,
    CASE phase WHEN 'at_target' THEN 0.12e0 WHEN 'building' THEN 0.12e0 ELSE 0.76e0 END AS shoot_share,
    CASE phase WHEN 'at_target' THEN 0.30e0 WHEN 'building' THEN 0.18e0 ELSE 0.12e0 END AS carry_share,
    phase = 'ready' AS forced_shot
FROM (
    SELECT *, CASE WHEN goals_before >= target_score THEN 'at_target'
                   WHEN counter_before < passes_per_goal THEN 'building' ELSE 'ready' END AS phase
    FROM state
) t
