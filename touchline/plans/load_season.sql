-- Rows read, stored, quarantined and repeated per raw table, and stored rows whose match has no stored rules.
WITH setups AS (
-- query: upsert_match_setup
), stored AS (
    SELECT 'match_setup' AS table_name, match_id FROM setups
    UNION ALL SELECT 'lineups', match_id FROM (
-- query: ingest_lineups
    ) l
    UNION ALL SELECT 'tracking', match_id FROM (
-- query: ingest_tracking
    ) t
    UNION ALL SELECT 'match_events', match_id FROM (
-- query: ingest_match_events
    ) e
    UNION ALL SELECT 'situations', s.match_id FROM (
-- query: validate_situations
    ) v JOIN (SELECT DISTINCT ON (situation_id) * FROM situations) s USING (situation_id) WHERE v.valid
), counted AS (
    SELECT 'match_setup' AS table_name, count(*) AS rows_read,
        count(DISTINCT (match_id, team)) - (SELECT count(*) FROM setups) AS quarantined FROM match_setup
    UNION ALL SELECT 'lineups', count(*), 0 FROM lineups
    UNION ALL SELECT 'tracking', count(*), count(DISTINCT (match_id, frame_id, team, number))
        - (SELECT count(*) FROM stored WHERE table_name = 'tracking') FROM tracking
    UNION ALL SELECT 'match_events', count(*), count(*) FILTER (WHERE lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) NOT IN (
        'pass_completed', 'pass_intercepted', 'shot_goal', 'shot_wide', 'shot_blocked', 'carry')) FROM match_events
    UNION ALL SELECT 'situations', count(*), count(DISTINCT situation_id)
        - (SELECT count(*) FROM stored WHERE table_name = 'situations') FROM situations
)
SELECT c.table_name, c.rows_read, count(s.table_name) AS stored, c.quarantined,
    c.rows_read - count(s.table_name) - c.quarantined AS repeats,
    count(*) FILTER (WHERE s.match_id IS NOT NULL AND s.match_id NOT IN (SELECT match_id FROM setups)) AS without_setup
FROM counted c LEFT JOIN stored s ON s.table_name = c.table_name
GROUP BY c.table_name, c.rows_read, c.quarantined
