-- snippet: scores of model 'press-net-2027-02' for the rows of a CTE score_in(k, five features), as scored_in.
, p AS (SELECT * FROM model_params WHERE model_id = 'press-net-2027-02'),
x AS (
    SELECT s.k, f.i, (f.v - m.value) / CASE WHEN sc.value = 0 THEN 1e0 ELSE sc.value END AS z
    FROM score_in s
    CROSS JOIN LATERAL (VALUES (0, s.stamina), (1, s.distance_goal), (2, CAST(s.nearby_defenders AS DOUBLE)),
                               (3, s.passing_accuracy), (4, CAST(s.match_minute AS DOUBLE))) f(i, v)
    JOIN p m ON m.param = 'mean' AND m.out_index = f.i
    JOIN p sc ON sc.param = 'scale' AND sc.out_index = f.i
    WHERE s.stamina IS NOT NULL AND s.distance_goal IS NOT NULL AND s.nearby_defenders IS NOT NULL
      AND s.passing_accuracy IS NOT NULL AND s.match_minute IS NOT NULL
),
h0 AS (
    SELECT x.k, w.out_index AS i, greatest(0e0, sum(x.z * w.value) + any_value(b.value)) AS z
    FROM x JOIN p w ON w.param = 'weight' AND w.layer = 0 AND w.in_index = x.i
    JOIN p b ON b.param = 'bias' AND b.layer = 0 AND b.out_index = w.out_index
    GROUP BY x.k, w.out_index
),
h1 AS (
    SELECT x.k, w.out_index AS i, greatest(0e0, sum(x.z * w.value) + any_value(b.value)) AS z
    FROM h0 x JOIN p w ON w.param = 'weight' AND w.layer = 1 AND w.in_index = x.i
    JOIN p b ON b.param = 'bias' AND b.layer = 1 AND b.out_index = w.out_index
    GROUP BY x.k, w.out_index
),
h2 AS (
    SELECT x.k, w.out_index AS i, greatest(0e0, sum(x.z * w.value) + any_value(b.value)) AS z
    FROM h1 x JOIN p w ON w.param = 'weight' AND w.layer = 2 AND w.in_index = x.i
    JOIN p b ON b.param = 'bias' AND b.layer = 2 AND b.out_index = w.out_index
    GROUP BY x.k, w.out_index
),
y AS (
    SELECT x.k, w.out_index AS i, 1e0 / (1e0 + exp(-(sum(x.z * w.value) + any_value(b.value)))) AS z
    FROM h2 x JOIN p w ON w.param = 'weight' AND w.layer = 3 AND w.in_index = x.i
    JOIN p b ON b.param = 'bias' AND b.layer = 3 AND b.out_index = w.out_index
    GROUP BY x.k, w.out_index
),
scored_in AS (
    SELECT k,
        max(z) FILTER (WHERE i = 0) AS pred_pass_success,
        max(z) FILTER (WHERE i = 1) AS pred_goal_probability,
        max(z) FILTER (WHERE i = 2) AS pred_fatigue_risk
    FROM y GROUP BY k
)
