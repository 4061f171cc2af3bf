-- Cleaned tracking, line-ups and match rules shared by the tracking oracles; the using query goes at the end.
WITH RECURSIVE uniq AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, frame_id, team, number
                                     ORDER BY received_ts, ts IS NULL, elapsed IS NULL, x IS NULL, y IS NULL,
                                              stamina IS NULL, has_ball IS NULL, ts, elapsed, x, y, stamina,
                                              has_ball) AS rn
        FROM tracking) t
    WHERE rn = 1
),
placed AS (
    SELECT * FROM uniq
    WHERE x IS NOT NULL AND y IS NOT NULL AND x BETWEEN 55 AND 1045 AND y BETWEEN 70 AND 630
),
lu AS (
    SELECT match_id, team, number, roster_order, role, home_x, home_y, passing_accuracy FROM (
        SELECT *, row_number() OVER (PARTITION BY match_id, team, number
                                     ORDER BY roster_order NULLS FIRST, role NULLS FIRST, home_x NULLS FIRST,
                                              home_y NULLS FIRST, passing_accuracy NULLS FIRST) AS rn
        FROM (
            SELECT match_id, team, number, roster_order, home_x, home_y, passing_accuracy,
                CASE lower(regexp_replace(role, '^\s+|\s+$', '', 'g'))
                    WHEN 'winger' THEN 'Winger' WHEN 'striker' THEN 'Striker' WHEN 'playmaker' THEN 'Playmaker'
                    WHEN 'midfielder' THEN 'Midfielder' WHEN 'defender' THEN 'Defender' ELSE 'Unknown' END AS role
            FROM lineups) r) t
    WHERE rn = 1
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
    SELECT match_id, team, target_score, passes_per_goal, coalesce(match_seconds, 120e0) AS match_seconds,
           kickoff_ts, updated_ts
    FROM setup_latest WHERE target_score IS NOT NULL AND target_score >= 0 AND passes_per_goal >= 1
),
placed_ro AS (
    SELECT p.*, lu.roster_order, lu.passing_accuracy AS acc
    FROM placed p LEFT JOIN lu USING (match_id, team, number)
),
carriers AS (SELECT * FROM placed_ro WHERE has_ball),
feats AS (
    SELECT p.match_id, p.frame_id, p.team, p.number, p.has_ball, p.elapsed, p.stamina,
        CASE WHEN p.team IN ('A', 'B') THEN least(55e0, greatest(1e0,
            abs(CASE p.team WHEN 'A' THEN 1045e0 ELSE 55e0 END - p.x) / 990e0 * 55e0)) END AS distance_goal,
        CAST((SELECT count(*) FROM placed o WHERE o.match_id = p.match_id AND o.frame_id = p.frame_id
              AND o.team <> p.team AND (o.x - p.x) * (o.x - p.x) + (o.y - p.y) * (o.y - p.y) <= 24025e0)
             AS INTEGER) AS nearby_defenders,
        p.acc AS passing_accuracy,
        CAST(least(90, greatest(1, floor(p.elapsed / greatest(15e0, coalesce(s.match_seconds, 120e0)) * 90e0) + 1))
             AS INTEGER) AS match_minute
    FROM placed_ro p LEFT JOIN setup_latest s ON s.match_id = p.match_id AND s.team = p.team
)
{body}
