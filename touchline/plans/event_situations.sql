-- Accepted events matched to the actor's latest placed row at or before them, with that row's features.
-- with: tracking_clean
, norm_ev AS (
    SELECT match_id, seq, ts, elapsed, team, number,
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type, received_ts
    FROM match_events
),
ev AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, seq
            ORDER BY received_ts, ts IS NULL, elapsed IS NULL, team IS NULL, number IS NULL, event_type IS NULL,
                     ts, elapsed, team, number, event_type) AS rn
        FROM norm_ev
        WHERE event_type IN ('pass_completed', 'pass_intercepted', 'shot_goal', 'shot_wide', 'shot_blocked', 'carry')
    ) t WHERE rn = 1
),
matched AS (
    SELECT e.*, m.frame_id FROM ev e LEFT JOIN (
        SELECT * FROM (
            SELECT e2.match_id, e2.seq, p.frame_id,
                row_number() OVER (PARTITION BY e2.match_id, e2.seq ORDER BY p.elapsed DESC, p.frame_id DESC) AS rn
            FROM ev e2 JOIN placed p
              ON p.match_id = e2.match_id AND p.team = e2.team AND p.number = e2.number AND p.elapsed <= e2.elapsed
        ) t WHERE rn = 1
    ) m ON m.match_id = e.match_id AND m.seq = e.seq
),
esit AS (
    SELECT m.*, f.stamina, f.distance_goal, f.nearby_defenders, f.passing_accuracy, f.match_minute
    FROM matched m LEFT JOIN feats f
      ON f.match_id = m.match_id AND f.frame_id = m.frame_id AND f.team = m.team AND f.number = m.number
)
{body}
