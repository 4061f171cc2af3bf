-- Complete generated situations with labels, their stratified test/train split and the validation hold-out.
-- with: labelled_situations
, train_rows AS (
    SELECT situation_id, stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute,
           pass_success, goal_probability, fatigue_risk
    FROM labelled
    WHERE source = 'generated' AND stamina IS NOT NULL AND distance_goal IS NOT NULL AND nearby_defenders IS NOT NULL
      AND passing_accuracy IS NOT NULL AND match_minute IS NOT NULL
),
cls AS (SELECT pass_success AS c, CAST(count(*) AS BIGINT) AS nc FROM train_rows GROUP BY 1),
tot AS (SELECT CAST(sum(nc) AS BIGINT) AS n, CAST(ceil(round(0.2e0 * sum(nc), 9)) AS BIGINT) AS t FROM cls),
q0 AS (SELECT c, nc, t, (t * nc) // n AS base, (t * nc) % n AS frac FROM cls, tot),
q1 AS (SELECT *, row_number() OVER (ORDER BY frac DESC, c) AS rk, t - sum(base) OVER () AS lft FROM q0),
quota AS (SELECT c, base + CASE WHEN rk <= lft THEN 1 ELSE 0 END AS quota FROM q1),
ranked AS (
    SELECT r.*, row_number() OVER (PARTITION BY pass_success ORDER BY hs, situation_id) AS rn
    FROM (SELECT *, ('0x' || substr(md5('7:split:' || CAST(situation_id AS VARCHAR)), 1, 8))::BIGINT AS hs
          FROM train_rows) r
),
split AS (
    SELECT ranked.* EXCLUDE (hs, rn), CASE WHEN rn <= quota THEN 'test' ELSE 'train' END AS split
    FROM ranked JOIN quota ON quota.c = ranked.pass_success
),
train AS (SELECT * FROM split WHERE split = 'train'),
vranked AS (
    SELECT t.*, row_number() OVER (ORDER BY hv, situation_id) AS rn,
           CAST(floor(round(0.8e0 * count(*) OVER (), 9)) AS BIGINT) AS nfit
    FROM (SELECT *, ('0x' || substr(md5('7:validation:' || CAST(situation_id AS VARCHAR)), 1, 8))::BIGINT AS hv
          FROM train) t
),
stats AS (
    SELECT avg(stamina) AS m0, avg(distance_goal) AS m1, avg(nearby_defenders) AS m2,
           avg(passing_accuracy) AS m3, avg(match_minute) AS m4,
           stddev_pop(stamina) AS s0, stddev_pop(distance_goal) AS s1, stddev_pop(nearby_defenders) AS s2,
           stddev_pop(passing_accuracy) AS s3, stddev_pop(match_minute) AS s4
    FROM train
)
{body}
