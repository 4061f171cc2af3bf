-- Mean and population deviation (zero -> 1) of each feature over the 'train' rows.
-- with: training_split
SELECT feature, position, mean, CASE WHEN sd IS NULL OR sd = 0 THEN 1e0 ELSE sd END AS scale
FROM (
    SELECT 'stamina' AS feature, 0 AS position, m0 AS mean, s0 AS sd FROM stats
    UNION ALL SELECT 'distance_goal', 1, m1, s1 FROM stats
    UNION ALL SELECT 'nearby_defenders', 2, m2, s2 FROM stats
    UNION ALL SELECT 'passing_accuracy', 3, m3, s3 FROM stats
    UNION ALL SELECT 'match_minute', 4, m4, s4 FROM stats
) t
