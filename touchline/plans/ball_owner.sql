-- Owner per frame (or loose) and whether it changed since the match's previous frame.
-- with: frame_owners
SELECT match_id, frame_id, owner_team, owner_number, loose,
    CASE WHEN k = 1 THEN NULL
         ELSE NOT (owner_team IS NOT DISTINCT FROM pt AND owner_number IS NOT DISTINCT FROM pn AND loose = pl) END
        AS changed
FROM lagged
