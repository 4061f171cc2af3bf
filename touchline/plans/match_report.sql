-- Per-side match report.
-- with: events_clean
SELECT match_id, team, target_score, passes_per_goal, goals, passes, shots, wide, turnovers, finished,
       CAST(finish_seq AS BIGINT) AS finish_seq
FROM report
