-- Whether and when both targets were met, and the score then.
-- with: events_clean
SELECT match_id, target_a, target_b, finished, CAST(finish_seq AS BIGINT) AS finish_seq,
       CAST(score_a AS BIGINT) AS score_a, CAST(score_b AS BIGINT) AS score_b
FROM result_scores
