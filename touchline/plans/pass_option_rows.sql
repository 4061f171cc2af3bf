-- Passing options of carrier rows, shared by the pass oracles; the using query goes at the end.
-- with: tracking_clean
, mates AS (
    SELECT c.match_id, c.frame_id, c.team, c.number, c.x AS cx, c.y AS cy, m.number AS option_number,
        m.x AS ox, m.y AS oy,
        coalesce((m.x - c.x) * CASE c.team WHEN 'A' THEN 1e0 WHEN 'B' THEN -1e0 END > -20e0, false) AS is_forward
    FROM carriers c JOIN placed_ro m
      ON m.match_id = c.match_id AND m.frame_id = c.frame_id AND m.team = c.team AND m.number <> c.number
),
flags AS (
    SELECT *, NOT bool_or(is_forward) OVER (PARTITION BY match_id, frame_id, team, number) AS fallback FROM mates
),
options AS (SELECT * FROM flags WHERE is_forward OR fallback)
{body}
