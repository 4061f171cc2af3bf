-- Per match and side: carriers, mean options and how often none was forward.
-- with: pass_option_rows
, per_carrier AS (
    SELECT c.match_id, c.team, c.frame_id, c.number,
        (SELECT count(*) FROM options o WHERE o.match_id = c.match_id AND o.frame_id = c.frame_id
             AND o.team = c.team AND o.number = c.number) AS n_options,
        NOT EXISTS (SELECT 1 FROM mates m WHERE m.match_id = c.match_id AND m.frame_id = c.frame_id
             AND m.team = c.team AND m.number = c.number AND m.is_forward) AS fb
    FROM carriers c
)
SELECT match_id, team, count(*) AS carrier_rows, avg(n_options) AS avg_options,
       count(*) FILTER (WHERE fb) AS fallback_rows, 1e0 - count(*) FILTER (WHERE fb) / count(*) AS forward_share
FROM per_carrier GROUP BY ALL
