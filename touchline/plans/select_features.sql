-- The five features as a fixed-order array per distinct situation (null elements kept, NaN kept).
SELECT DISTINCT ON (situation_id) situation_id,
    [stamina, distance_goal, CAST(nearby_defenders AS DOUBLE), passing_accuracy, CAST(match_minute AS DOUBLE)] AS features
FROM situations
