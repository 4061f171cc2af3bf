-- Ball owner per frame with the previous frame's owner; the using query goes at the end.
-- with: tracking_clean
, owners AS (
    SELECT f.match_id, f.frame_id, o.team AS owner_team, o.number AS owner_number, o.number IS NULL AS loose
    FROM (SELECT DISTINCT match_id, frame_id FROM uniq) f
    LEFT JOIN (
        SELECT * FROM (
            SELECT u.match_id, u.frame_id, u.team, u.number,
                row_number() OVER (PARTITION BY u.match_id, u.frame_id
                                   ORDER BY lu.roster_order NULLS LAST, u.team, u.number) AS rn
            FROM uniq u LEFT JOIN lu USING (match_id, team, number) WHERE u.has_ball) h
        WHERE rn = 1
    ) o ON o.match_id = f.match_id AND o.frame_id = f.frame_id
),
lagged AS (
    SELECT *,
        lag(owner_team) OVER w AS pt, lag(owner_number) OVER w AS pn, lag(loose) OVER w AS pl,
        row_number() OVER w AS k
    FROM owners WINDOW w AS (PARTITION BY match_id ORDER BY frame_id)
)
{body}
