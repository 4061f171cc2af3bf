-- Passes tried and completed between each pair of teammates, and their share of the side's passes.
WITH ev AS (
-- query: ingest_match_events
), pairs AS (
    SELECT e.match_id, e.team, e.number AS passer_number, d.receiver_number, count(*) AS passes,
        count(*) FILTER (WHERE e.event_type = 'pass_completed') AS completed
    FROM ev e JOIN (SELECT DISTINCT match_id, seq, receiver_number FROM pass_details) d USING (match_id, seq)
    WHERE e.event_type IN ('pass_completed', 'pass_intercepted') AND e.number <> d.receiver_number
    GROUP BY ALL
)
SELECT *, completed / passes AS completion_rate, passes / sum(passes) OVER (PARTITION BY match_id, team) AS share FROM pairs
