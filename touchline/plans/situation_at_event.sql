-- Each accepted event with its actor's latest situation at or before it.
-- with: event_situations
SELECT match_id, seq, frame_id, stamina, distance_goal, nearby_defenders, passing_accuracy, match_minute FROM esit
