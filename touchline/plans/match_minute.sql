-- Match minute of each accepted event from the acting side's latest clock length.
-- with: events_clean
SELECT e.match_id, e.seq, e.elapsed,
    CAST(least(90, greatest(1, floor(e.elapsed / greatest(15e0, coalesce(s.match_seconds, 120e0)) * 90e0) + 1)) AS INTEGER)
        AS match_minute
FROM ev e LEFT JOIN setup_latest s ON s.match_id = e.match_id AND s.team = e.team
