-- Both sides' score and the scoreline after each accepted event.
-- with: events_clean
SELECT e.match_id, e.seq, e.team, e.event_type, CAST(s.score_a AS BIGINT) AS score_a, CAST(s.score_b AS BIGINT) AS score_b,
       CAST(s.score_a AS VARCHAR) || '-' || CAST(s.score_b AS VARCHAR) AS scoreline
FROM ev e JOIN scores s USING (match_id, seq)
