-- Population stability index per feature between live and generated situations.
WITH sit AS (SELECT DISTINCT ON (situation_id) * FROM situations),
long AS (
    SELECT source, 'stamina' AS feature, stamina AS v, 35e0 AS lo, 100e0 AS hi FROM sit
    UNION ALL SELECT source, 'distance_goal', distance_goal, 1e0, 55e0 FROM sit
    UNION ALL SELECT source, 'nearby_defenders', CAST(nearby_defenders AS DOUBLE), 0e0, 5e0 FROM sit
    UNION ALL SELECT source, 'passing_accuracy', passing_accuracy, 45e0, 99e0 FROM sit
    UNION ALL SELECT source, 'match_minute', CAST(match_minute AS DOUBLE), 1e0, 90e0 FROM sit
),
binned AS (
    SELECT source, feature, CAST(least(9, greatest(0, floor((v - lo) / (hi - lo) * 10e0))) AS INTEGER) AS bin
    FROM long WHERE v IS NOT NULL AND NOT isnan(CAST(CAST(v AS VARCHAR) AS DOUBLE)) AND source IN ('live', 'generated')
),
totals AS (
    SELECT f.feature,
        (SELECT count(*) FROM binned b WHERE b.feature = f.feature AND b.source = 'live') AS live_rows,
        (SELECT count(*) FROM binned b WHERE b.feature = f.feature AND b.source = 'generated') AS generated_rows
    FROM (SELECT DISTINCT feature FROM long) f
),
grid AS (SELECT t.*, g.bin FROM totals t, range(10) g(bin)),
shares AS (
    SELECT g.feature, g.live_rows, g.generated_rows,
        greatest(0.0001e0, CASE WHEN g.live_rows > 0 THEN
            (SELECT count(*) FROM binned b WHERE b.feature = g.feature AND b.source = 'live' AND b.bin = g.bin) / g.live_rows
            ELSE 0e0 END) AS live,
        greatest(0.0001e0, CASE WHEN g.generated_rows > 0 THEN
            (SELECT count(*) FROM binned b WHERE b.feature = g.feature AND b.source = 'generated' AND b.bin = g.bin) / g.generated_rows
            ELSE 0e0 END) AS gen
    FROM grid g
)
SELECT feature, CAST(live_rows AS BIGINT) AS live_rows, CAST(generated_rows AS BIGINT) AS generated_rows,
       sum((live - gen) * ln(live / gen)) AS psi
FROM shares GROUP BY ALL
