-- Report rows of matches that late rows (received after 2027-01-01) add new accepted events to.
-- with: events_clean
, accepted_raw AS (
    SELECT match_id, seq, received_ts FROM norm
    WHERE event_type IN ('pass_completed', 'pass_intercepted', 'shot_goal', 'shot_wide', 'shot_blocked', 'carry')
),
touched AS (
    SELECT DISTINCT l.match_id FROM accepted_raw l
    WHERE l.received_ts > TIMESTAMPTZ '2027-01-01 00:00:00+00'
      AND NOT EXISTS (SELECT 1 FROM accepted_raw s WHERE s.match_id = l.match_id AND s.seq = l.seq
                      AND s.received_ts <= TIMESTAMPTZ '2027-01-01 00:00:00+00')
)
SELECT match_id, team, target_score, passes_per_goal, goals, passes, shots, wide, turnovers, finished,
       CAST(finish_seq AS BIGINT) AS finish_seq
FROM report WHERE match_id IN (SELECT match_id FROM touched)
