-- Carrier rows in possession spells with their decision flags; the using query goes at the end.
-- with: tracking_clean
, frames AS (
    SELECT match_id, frame_id, lag(frame_id) OVER (PARTITION BY match_id ORDER BY frame_id) AS prev_frame_id
    FROM (SELECT DISTINCT match_id, frame_id FROM placed) f
),
c AS (
    SELECT p.match_id, p.frame_id, p.team, p.number, p.elapsed, q.elapsed AS prev_elapsed
    FROM placed p JOIN frames f ON f.match_id = p.match_id AND f.frame_id = p.frame_id
    LEFT JOIN placed q ON q.match_id = p.match_id AND q.frame_id = f.prev_frame_id AND q.team = p.team
                       AND q.number = p.number AND q.has_ball
    WHERE p.has_ball
),
s AS (
    SELECT *, sum(CASE WHEN prev_elapsed IS NULL THEN 1 ELSE 0 END)
              OVER (PARTITION BY match_id, team, number ORDER BY frame_id) AS spell
    FROM c
),
t AS (
    SELECT *, first_value(frame_id) OVER w AS start_frame, first_value(elapsed) OVER w AS t0
    FROM s WINDOW w AS (PARTITION BY match_id, team, number, spell ORDER BY frame_id)
),
spell_rows AS (
    SELECT *, prev_elapsed IS NULL OR floor((elapsed - t0) / 0.85e0) > floor((prev_elapsed - t0) / 0.85e0) AS decision
    FROM t
)
{body}
