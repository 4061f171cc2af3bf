-- Share of each match's frames owned by each side present in its tracking.
-- with: frame_owners
, ob AS (
    SELECT match_id, frame_id, owner_team, loose FROM lagged
),
teams AS (SELECT DISTINCT match_id, team FROM uniq),
n AS (SELECT match_id, count(*) AS frames FROM ob GROUP BY match_id)
SELECT t.match_id, t.team,
    CAST((SELECT count(*) FROM ob WHERE ob.match_id = t.match_id AND ob.owner_team = t.team AND NOT ob.loose) AS BIGINT)
        AS owned_frames,
    n.frames,
    (SELECT count(*) FROM ob WHERE ob.match_id = t.match_id AND ob.owner_team = t.team AND NOT ob.loose) / n.frames
        AS share
FROM teams t JOIN n USING (match_id)
