-- Valid flag and the first failing feature per distinct situation.
SELECT situation_id, source, reason IS NULL AS valid, reason
FROM (
    SELECT situation_id, source,
        CASE WHEN stamina IS NULL OR isnan(CAST(CAST(stamina AS VARCHAR) AS DOUBLE)) THEN 'stamina:null'
             WHEN stamina < 0 OR stamina > 100 THEN 'stamina:range'
             WHEN distance_goal IS NULL OR isnan(CAST(CAST(distance_goal AS VARCHAR) AS DOUBLE)) THEN 'distance_goal:null'
             WHEN distance_goal < 1 OR distance_goal > 55 THEN 'distance_goal:range'
             WHEN nearby_defenders IS NULL THEN 'nearby_defenders:null'
             WHEN nearby_defenders < 0 OR nearby_defenders > 5 THEN 'nearby_defenders:range'
             WHEN passing_accuracy IS NULL OR isnan(CAST(CAST(passing_accuracy AS VARCHAR) AS DOUBLE)) THEN 'passing_accuracy:null'
             WHEN passing_accuracy < 0 OR passing_accuracy > 100 THEN 'passing_accuracy:range'
             WHEN match_minute IS NULL THEN 'match_minute:null'
             WHEN match_minute < 1 OR match_minute > 90 THEN 'match_minute:range'
        END AS reason
    FROM (SELECT DISTINCT ON (situation_id) * FROM situations) s
) t
