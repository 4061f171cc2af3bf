-- Accepted, de-duplicated events with normalised action names.
-- with: events_clean
SELECT match_id, seq, ts, elapsed, team, number, event_type, received_ts FROM ev
