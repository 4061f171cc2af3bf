-- Shots converted by the rule 'N counted passes, then a shot, at most target times', walked recursively.
-- with: events_clean
, numbered AS (
    SELECT g.*, row_number() OVER (PARTITION BY match_id, team ORDER BY seq) AS k FROM g
),
walk AS (
    SELECT match_id, team, k, seq, number, event_type, target_score, passes_per_goal,
        CASE WHEN event_type = 'pass_completed' AND 0 < target_score THEN 1 ELSE 0 END AS c,
        CASE WHEN event_type IN ('shot_goal', 'shot_wide', 'shot_blocked') AND 0 >= passes_per_goal
                  AND 0 < target_score THEN 1 ELSE 0 END AS conv,
        0 AS conv_dummy
    FROM numbered WHERE k = 1
    UNION ALL
    SELECT n.match_id, n.team, n.k, n.seq, n.number, n.event_type, n.target_score, n.passes_per_goal,
        CASE WHEN n.event_type = 'pass_completed' AND w.conv < n.target_score THEN w.c + 1
             WHEN n.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked') AND w.c >= n.passes_per_goal
                  AND w.conv < n.target_score THEN 0
             ELSE w.c END,
        CASE WHEN n.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked') AND w.c >= n.passes_per_goal
                  AND w.conv < n.target_score THEN w.conv + 1 ELSE w.conv END,
        CASE WHEN n.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked') AND w.c >= n.passes_per_goal
                  AND w.conv < n.target_score THEN 1 ELSE 0 END
    FROM walk w JOIN numbered n ON n.match_id = w.match_id AND n.team = w.team AND n.k = w.k + 1
)
SELECT match_id, seq, team, number,
    (k = 1 AND conv = 1) OR (k > 1 AND conv_dummy = 1) AS converted,
    CASE WHEN (k = 1 AND conv = 1) OR (k > 1 AND conv_dummy = 1) THEN conv END AS conversion
FROM walk WHERE event_type IN ('shot_goal', 'shot_wide', 'shot_blocked')
