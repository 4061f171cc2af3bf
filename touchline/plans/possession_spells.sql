-- Possession spells: runs of a match's consecutive frames in which one player has the ball.
-- with: spell_rows
SELECT match_id, team, number, start_frame, max(frame_id) AS end_frame, min(elapsed) AS start_elapsed,
    max(elapsed) AS end_elapsed, count(*) AS frames, count(*) FILTER (WHERE decision) AS decisions,
    max(elapsed) - min(elapsed) AS seconds
FROM spell_rows GROUP BY match_id, team, number, start_frame
