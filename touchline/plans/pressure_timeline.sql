-- Pressure on each side's carriers per match minute.
-- with: tracking_clean
SELECT match_id, team, match_minute, count(*) AS carrier_rows, avg(nearby_defenders) AS avg_defenders,
    max(nearby_defenders) AS max_defenders, count(*) FILTER (WHERE nearby_defenders >= 3) AS high_pressure_rows
FROM feats WHERE has_ball GROUP BY ALL
