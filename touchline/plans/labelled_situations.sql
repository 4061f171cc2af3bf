-- NaN tests cast through text: DuckDB may fold isnan() to false from Parquet statistics that leave NaN out.
-- Distinct situations with NaN features turned to null and the three formula labels (seed 7).
-- Shared by the oracle queries over situations; the using query goes at the marker at the end.
WITH sit AS (
    SELECT DISTINCT ON (situation_id)
        situation_id, source,
        CASE WHEN isnan(CAST(CAST(stamina AS VARCHAR) AS DOUBLE)) THEN NULL ELSE stamina END AS stamina,
        CASE WHEN isnan(CAST(CAST(distance_goal AS VARCHAR) AS DOUBLE)) THEN NULL ELSE distance_goal END AS distance_goal,
        nearby_defenders,
        CASE WHEN isnan(CAST(CAST(passing_accuracy AS VARCHAR) AS DOUBLE)) THEN NULL ELSE passing_accuracy END AS passing_accuracy,
        match_minute
    FROM situations
),
draws AS (
    SELECT *,
        (('0x' || substr(md5('7:noise1:' || CAST(situation_id AS VARCHAR)), 1, 8))::BIGINT + 0.5e0) / 4294967296.0e0 AS u1,
        (('0x' || substr(md5('7:noise2:' || CAST(situation_id AS VARCHAR)), 1, 8))::BIGINT + 0.5e0) / 4294967296.0e0 AS u2
    FROM sit
),
labelled AS (
    SELECT situation_id, source, stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute,
        CASE WHEN stamina IS NULL OR distance_goal IS NULL OR nearby_defenders IS NULL
                  OR passing_accuracy IS NULL OR match_minute IS NULL THEN NULL
             WHEN 0.36e0 * stamina + 0.56e0 * passing_accuracy - 8.7e0 * nearby_defenders
                  - 0.23e0 * distance_goal - 0.055e0 * match_minute
                  + 1.5e0 * sqrt(-2e0 * ln(u1)) * cos(2e0 * pi() * u2) >= 35e0 THEN 1 ELSE 0 END AS pass_success,
        CASE WHEN stamina IS NULL OR distance_goal IS NULL OR nearby_defenders IS NULL
                  OR passing_accuracy IS NULL OR match_minute IS NULL THEN NULL
             ELSE least(0.96e0, greatest(0.02e0, 1e0 / (1e0 + exp(-(2.5e0 + 0.015e0 * stamina + 0.011e0 * passing_accuracy
              - 0.11e0 * distance_goal - 0.48e0 * nearby_defenders - 0.004e0 * match_minute))))) END AS goal_probability,
        CASE WHEN stamina IS NULL OR distance_goal IS NULL OR nearby_defenders IS NULL OR match_minute IS NULL
             THEN NULL
             ELSE least(0.98e0, greatest(0.02e0, 1e0 - stamina / 100e0 + match_minute / 132e0
              + 0.04e0 * nearby_defenders + distance_goal / 500e0)) END AS fatigue_risk
    FROM draws
)
{body}
