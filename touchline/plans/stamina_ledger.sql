-- Running stamina and tired flag per placed row.
-- with: stamina_ledger_rows
SELECT match_id, frame_id, team, number, v AS stamina_ledger, v < 24e0 AS tired FROM ledger
