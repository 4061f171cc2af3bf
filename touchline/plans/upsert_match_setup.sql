-- Latest valid setup version per match and side.
-- with: tracking_clean
SELECT match_id, team, target_score, passes_per_goal, match_seconds, kickoff_ts, updated_ts FROM setup_valid
