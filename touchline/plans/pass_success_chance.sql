-- Rule-based pass completion chance per distinct situation.
-- with: labelled_situations
SELECT situation_id,
       CASE WHEN stamina IS NULL OR nearby_defenders IS NULL OR passing_accuracy IS NULL THEN NULL ELSE least(0.94e0, greatest(0.35e0, passing_accuracy / 100e0 + stamina / 360e0 - 0.08e0 * nearby_defenders)) END
           AS pass_success_chance
FROM labelled
