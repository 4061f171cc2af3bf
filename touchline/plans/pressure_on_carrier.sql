-- Per match and side: carrier rows and the pressure they faced.
-- with: tracking_clean
SELECT match_id, team, count(*) AS carrier_rows, avg(nearby_defenders) AS avg_defenders,
    count(*) FILTER (WHERE nearby_defenders >= 3) AS high_pressure_rows, max(nearby_defenders) AS max_defenders
FROM feats WHERE has_ball GROUP BY ALL
