-- Rule-based pass chance at recorded passes against the completion rate, by tenths.
-- with: event_situations
SELECT bucket, count(*) AS passes, count(*) FILTER (WHERE event_type = 'pass_completed') AS completed,
    count(*) FILTER (WHERE event_type = 'pass_completed') / count(*) AS completion_rate, avg(chance) AS mean_chance
FROM (
    SELECT *, floor(chance * 10e0) / 10e0 AS bucket FROM (
        SELECT *, least(0.94e0, greatest(0.35e0, passing_accuracy / 100e0 + stamina / 360e0 - 0.08e0 * nearby_defenders))
            AS chance
        FROM esit
        WHERE event_type IN ('pass_completed', 'pass_intercepted') AND stamina IS NOT NULL
          AND nearby_defenders IS NOT NULL AND passing_accuracy IS NOT NULL
    ) a
) b GROUP BY bucket
