-- One report row per player and match, each measure taken from the job that defines it.
WITH roles AS (
-- query: ingest_lineups
), ev AS (
-- query: ingest_match_events
), runs AS (
-- query: distance_covered
), owners AS (
-- query: ball_owner
), tired AS (
-- query: fatigue_alerts
), chances AS (
-- query: shot_chances
), players AS (
    SELECT match_id, team, number FROM lineups UNION SELECT match_id, team, number FROM tracking
    UNION SELECT match_id, team, number FROM ev WHERE number IS NOT NULL
), counted AS (
    SELECT match_id, team, number, count(*) FILTER (WHERE event_type LIKE 'pass%') AS passes,
        count(*) FILTER (WHERE event_type = 'pass_completed') AS completed, count(*) FILTER (WHERE event_type LIKE 'shot%') AS shots,
        count(*) FILTER (WHERE event_type = 'shot_goal') AS goals,
        count(*) FILTER (WHERE event_type IN ('pass_intercepted', 'shot_blocked')) AS turnovers
    FROM ev GROUP BY ALL
), cut_out AS (
    SELECT e.match_id, CASE e.team WHEN 'A' THEN 'B' ELSE 'A' END AS team, d.interceptor_number AS number, count(*) AS interceptions
    FROM ev e JOIN (SELECT DISTINCT match_id, seq, interceptor_number FROM pass_details) d USING (match_id, seq)
    WHERE e.event_type = 'pass_intercepted' GROUP BY ALL
), xg AS (SELECT match_id, team, number, sum(pred_goal_probability) AS xg FROM chances GROUP BY ALL),
owned AS (SELECT match_id, owner_team AS team, owner_number AS number, count(*) AS owned_frames FROM owners WHERE NOT loose GROUP BY ALL)
SELECT match_id, team, number, r.role, coalesce(passes, 0) AS passes, coalesce(completed, 0) AS completed, coalesce(shots, 0) AS shots,
    coalesce(goals, 0) AS goals, coalesce(turnovers, 0) AS turnovers, coalesce(interceptions, 0) AS interceptions,
    coalesce(xg, 0e0) AS xg, coalesce(distance, 0e0) AS distance, coalesce(owned_frames, 0) AS owned_frames, t.elapsed AS tired_at
FROM players LEFT JOIN roles r USING (match_id, team, number) LEFT JOIN counted USING (match_id, team, number)
LEFT JOIN cut_out USING (match_id, team, number) LEFT JOIN xg USING (match_id, team, number)
LEFT JOIN runs USING (match_id, team, number) LEFT JOIN owned USING (match_id, team, number)
LEFT JOIN tired t USING (match_id, team, number)
