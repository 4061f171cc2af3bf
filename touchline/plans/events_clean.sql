-- Accepted events, current rules with defaults and each side's state per event; the using query goes at the end.
WITH RECURSIVE norm AS (
    SELECT match_id, seq, ts, elapsed, team, number,
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type, received_ts
    FROM match_events
),
ev AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, seq
            ORDER BY received_ts, ts IS NULL, elapsed IS NULL, team IS NULL, number IS NULL, event_type IS NULL,
                     ts, elapsed, team, number, event_type) AS rn
        FROM norm
        WHERE event_type IN ('pass_completed', 'pass_intercepted', 'shot_goal', 'shot_wide', 'shot_blocked', 'carry')
    ) t WHERE rn = 1
),
setup_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, team
                                     ORDER BY updated_ts DESC, target_score DESC NULLS LAST,
                                              passes_per_goal DESC NULLS LAST, match_seconds DESC NULLS LAST,
                                              kickoff_ts DESC NULLS LAST) AS rn
        FROM match_setup) t
    WHERE rn = 1
),
setup_valid AS (
    SELECT * FROM setup_latest WHERE target_score IS NOT NULL AND target_score >= 0 AND passes_per_goal >= 1
),
teams AS (SELECT match_id, team FROM ev UNION SELECT match_id, team FROM match_setup),
rules AS (
    SELECT t.match_id, t.team,
        coalesce(s.target_score, CASE WHEN t.team = 'A' THEN 2 ELSE 1 END) AS target_score,
        coalesce(s.passes_per_goal, 4) AS passes_per_goal
    FROM (SELECT match_id, team FROM teams
          UNION SELECT match_id, 'A' FROM teams UNION SELECT match_id, 'B' FROM teams) t
    LEFT JOIN setup_valid s ON s.match_id = t.match_id AND s.team = t.team
),
g AS (
    SELECT e.*, r.target_score, r.passes_per_goal,
        coalesce(sum(CASE WHEN e.event_type = 'shot_goal' THEN 1 ELSE 0 END) OVER (
            PARTITION BY e.match_id, e.team ORDER BY e.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS goals_before
    FROM ev e JOIN rules r ON r.match_id = e.match_id AND r.team = e.team
),
c AS (
    SELECT *, event_type = 'pass_completed' AND goals_before < target_score AS counted FROM g
),
st AS (
    SELECT *,
        CAST(coalesce(sum(CASE WHEN counted THEN 1 ELSE 0 END) OVER (
            PARTITION BY match_id, team, goals_before ORDER BY seq
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INTEGER) AS counter_before
    FROM c
),
state AS (
    SELECT *,
        CAST(CASE WHEN event_type = 'shot_goal' THEN 0 ELSE counter_before + CASE WHEN counted THEN 1 ELSE 0 END END
             AS INTEGER) AS counter_after,
        goals_before + CASE WHEN event_type = 'shot_goal' THEN 1 ELSE 0 END AS goals_after
    FROM st
),
scores AS (
    SELECT match_id, seq,
        sum(CASE WHEN team = 'A' AND event_type = 'shot_goal' THEN 1 ELSE 0 END) OVER w AS score_a,
        sum(CASE WHEN team = 'B' AND event_type = 'shot_goal' THEN 1 ELSE 0 END) OVER w AS score_b
    FROM ev WINDOW w AS (PARTITION BY match_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
targets AS (
    SELECT m.match_id,
        (SELECT target_score FROM rules r WHERE r.match_id = m.match_id AND r.team = 'A') AS target_a,
        (SELECT target_score FROM rules r WHERE r.match_id = m.match_id AND r.team = 'B') AS target_b
    FROM (SELECT DISTINCT match_id FROM teams) m
),
result AS (
    SELECT t.match_id, t.target_a, t.target_b,
        CASE WHEN t.target_a <= 0 AND t.target_b <= 0 THEN 0
             ELSE (SELECT min(seq) FROM scores s WHERE s.match_id = t.match_id
                   AND s.score_a >= t.target_a AND s.score_b >= t.target_b) END AS finish_seq
    FROM targets t
),
result_scores AS (
    SELECT r.*, r.finish_seq IS NOT NULL AS finished,
        CASE WHEN r.finish_seq = 0 THEN 0
             WHEN r.finish_seq IS NOT NULL THEN (SELECT score_a FROM scores s WHERE s.match_id = r.match_id AND s.seq = r.finish_seq)
             ELSE coalesce((SELECT score_a FROM scores s WHERE s.match_id = r.match_id ORDER BY seq DESC LIMIT 1), 0) END
            AS score_a,
        CASE WHEN r.finish_seq = 0 THEN 0
             WHEN r.finish_seq IS NOT NULL THEN (SELECT score_b FROM scores s WHERE s.match_id = r.match_id AND s.seq = r.finish_seq)
             ELSE coalesce((SELECT score_b FROM scores s WHERE s.match_id = r.match_id ORDER BY seq DESC LIMIT 1), 0) END
            AS score_b
    FROM result r
),
report AS (
    SELECT t.match_id, t.team, r.target_score, r.passes_per_goal,
        CAST(count(*) FILTER (WHERE s.event_type = 'shot_goal') AS BIGINT) AS goals,
        CAST(count(*) FILTER (WHERE s.counted) AS BIGINT) AS passes,
        CAST(count(*) FILTER (WHERE s.event_type IN ('shot_goal', 'shot_wide', 'shot_blocked')) AS BIGINT) AS shots,
        CAST(count(*) FILTER (WHERE s.event_type = 'shot_wide') AS BIGINT) AS wide,
        CAST(count(*) FILTER (WHERE s.event_type IN ('pass_intercepted', 'shot_blocked')) AS BIGINT) AS turnovers,
        any_value(x.finished) AS finished, any_value(x.finish_seq) AS finish_seq
    FROM teams t JOIN rules r ON r.match_id = t.match_id AND r.team = t.team
    LEFT JOIN state s ON s.match_id = t.match_id AND s.team = t.team
    LEFT JOIN result_scores x ON x.match_id = t.match_id
    GROUP BY t.match_id, t.team, r.target_score, r.passes_per_goal
)
{body}
