-- Every distinct situation standardised with the training statistics.
-- with: training_split
SELECT situation_id,
    (stamina - m0) / CASE WHEN s0 = 0 THEN 1e0 ELSE s0 END AS stamina,
    (distance_goal - m1) / CASE WHEN s1 = 0 THEN 1e0 ELSE s1 END AS distance_goal,
    (nearby_defenders - m2) / CASE WHEN s2 = 0 THEN 1e0 ELSE s2 END AS nearby_defenders,
    (passing_accuracy - m3) / CASE WHEN s3 = 0 THEN 1e0 ELSE s3 END AS passing_accuracy,
    (match_minute - m4) / CASE WHEN s4 = 0 THEN 1e0 ELSE s4 END AS match_minute
FROM sit, stats
