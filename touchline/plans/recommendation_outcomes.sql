-- Each decision's advice next to the first accepted event of the same match and side at or after it.
-- with: decision_scores
, nxt AS (
    SELECT * FROM (
        SELECT r.match_id, r.frame_id, r.team, r.number, e.seq, e.number AS next_number, e.event_type,
            row_number() OVER (PARTITION BY r.match_id, r.frame_id, r.team, r.number ORDER BY e.elapsed, e.seq) AS rn
        FROM decided r JOIN ev e ON e.match_id = r.match_id AND e.team = r.team AND e.elapsed >= r.elapsed
    ) t WHERE rn = 1
)
SELECT r.match_id, r.frame_id, r.team, r.number, r.recommended_strategy,
    CASE WHEN r.recommended_strategy = 'Shoot' THEN 'shot' WHEN r.recommended_strategy = 'Carry ball into space'
         THEN 'carry' WHEN r.recommended_strategy IS NOT NULL THEN 'pass' END AS advised_action,
    n.seq AS next_seq, n.next_number, n.event_type AS next_event_type,
    CASE WHEN n.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked') THEN 'shot' WHEN n.event_type = 'carry'
         THEN 'carry' WHEN n.event_type IN ('pass_completed', 'pass_intercepted') THEN 'pass' END AS next_action,
    (CASE WHEN r.recommended_strategy = 'Shoot' THEN 'shot' WHEN r.recommended_strategy = 'Carry ball into space'
          THEN 'carry' WHEN r.recommended_strategy IS NOT NULL THEN 'pass' END)
    = (CASE WHEN n.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked') THEN 'shot' WHEN n.event_type = 'carry'
            THEN 'carry' WHEN n.event_type IN ('pass_completed', 'pass_intercepted') THEN 'pass' END) AS followed
FROM decided r LEFT JOIN nxt n
  ON n.match_id = r.match_id AND n.frame_id = r.frame_id AND n.team = r.team AND n.number = r.number
