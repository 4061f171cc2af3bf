-- The acting side's pass counter and readiness before and after each event.
-- with: events_clean
SELECT match_id, seq, team, counter_before, counter_after,
    goals_before < target_score AND counter_before >= passes_per_goal AS ready_before,
    goals_after < target_score AND counter_after >= passes_per_goal AS ready_after
FROM state
