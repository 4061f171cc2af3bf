-- First row per player whose running stamina is below 24.
-- with: stamina_ledger_rows
SELECT match_id, team, number, frame_id, elapsed, v AS stamina_ledger FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id, team, number ORDER BY frame_id) AS rn
    FROM ledger WHERE v < 24e0
) t WHERE rn = 1
