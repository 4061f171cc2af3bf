-- Decision moments with features, model scores and strategy; the using query goes at the end.
-- with: spell_rows
, dec AS (
    SELECT f.* FROM spell_rows d JOIN feats f
      ON f.match_id = d.match_id AND f.frame_id = d.frame_id AND f.team = d.team AND f.number = d.number
    WHERE d.decision
),
score_in AS (
    SELECT CAST(match_id AS VARCHAR) || ':' || CAST(frame_id AS VARCHAR) || ':' || team || ':' || CAST(number AS VARCHAR) AS k,
           stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute
    FROM dec
)
-- include: network_layers
, decided AS (
    SELECT d.match_id, d.frame_id, d.team, d.number, d.elapsed, d.stamina, d.distance_goal, d.nearby_defenders,
        d.passing_accuracy, d.match_minute, o.pred_pass_success, o.pred_goal_probability, o.pred_fatigue_risk,
        CASE WHEN o.pred_pass_success IS NULL THEN NULL
             WHEN o.pred_fatigue_risk >= 0.74e0 THEN 'Slow tempo and recycle possession'
             WHEN o.pred_goal_probability >= 0.58e0 THEN 'Shoot'
             WHEN o.pred_pass_success >= 0.68e0 AND d.nearby_defenders >= 3 THEN 'Quick one-touch pass'
             WHEN d.nearby_defenders >= 4 THEN 'Switch play'
             WHEN o.pred_pass_success >= 0.62e0 THEN 'Forward pass'
             ELSE 'Carry ball into space' END AS recommended_strategy
    FROM dec d LEFT JOIN scored_in o
      ON o.k = CAST(d.match_id AS VARCHAR) || ':' || CAST(d.frame_id AS VARCHAR) || ':' || d.team || ':' || CAST(d.number AS VARCHAR)
),
ev AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT match_id, seq, elapsed, team, number, received_ts, ev_type AS event_type,
            row_number() OVER (PARTITION BY match_id, seq ORDER BY received_ts, ts IS NULL, elapsed IS NULL, team IS NULL,
                               number IS NULL, ev_type IS NULL, ts, elapsed, team, number, ev_type) AS rn
        FROM (SELECT *, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS ev_type FROM match_events) m
        WHERE ev_type IN ('pass_completed', 'pass_intercepted', 'shot_goal', 'shot_wide', 'shot_blocked', 'carry')
    ) t WHERE rn = 1
)
{body}
