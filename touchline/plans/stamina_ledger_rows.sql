-- Running stamina per placed row by a recursive walk over each player's rows; the using query goes at the end.
-- with: tracking_clean
, ordered AS (
    SELECT match_id, team, number, frame_id, elapsed, x, y, stamina, coalesce(has_ball, false) AS ball,
        row_number() OVER (PARTITION BY match_id, team, number ORDER BY frame_id) AS k
    FROM placed
),
ledger AS (
    SELECT *, CASE WHEN stamina IS NULL OR isnan(CAST(CAST(stamina AS VARCHAR) AS DOUBLE)) THEN 100e0 ELSE least(100e0, greatest(0e0, stamina)) END
              AS v
    FROM ordered WHERE k = 1
    UNION ALL
    SELECT n.*, CASE WHEN n.x <> l.x OR n.y <> l.y
                     THEN greatest(0e0, l.v - CASE WHEN n.ball THEN 0.9e0 ELSE 0.42e0 END * (n.elapsed - l.elapsed))
                     ELSE least(100e0, l.v + 1.4e0 * (n.elapsed - l.elapsed)) END
    FROM ledger l JOIN ordered n
      ON n.match_id = l.match_id AND n.team = l.team AND n.number = l.number AND n.k = l.k + 1
)
{body}
