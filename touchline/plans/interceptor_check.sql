-- Recorded interceptors against the opponents ranked by distance to the point 55% along the pass.
-- with: event_situations
, cut AS (
    SELECT m.match_id, m.seq, m.team, m.frame_id, m.number, d.receiver_number, d.interceptor_number
    FROM matched m LEFT JOIN (SELECT DISTINCT * FROM pass_details) d USING (match_id, seq) WHERE m.event_type = 'pass_intercepted'
), points AS (
    SELECT c.*, a.x + 0.55e0 * (b.x - a.x) AS px, a.y + 0.55e0 * (b.y - a.y) AS py
    FROM cut c
    JOIN placed a ON (a.match_id, a.frame_id, a.team, a.number) = (c.match_id, c.frame_id, c.team, c.number)
    JOIN placed b ON (b.match_id, b.frame_id, b.team, b.number) = (c.match_id, c.frame_id, c.team, c.receiver_number)
    WHERE c.number <> c.receiver_number
), ranked AS (
    SELECT p.match_id, p.seq, p.interceptor_number, o.number,
        row_number() OVER (PARTITION BY p.match_id, p.seq ORDER BY sqrt((o.x - px) * (o.x - px) + (o.y - py) * (o.y - py)),
                           o.roster_order NULLS LAST, o.number) AS rank
    FROM points p JOIN placed_ro o ON o.match_id = p.match_id AND o.frame_id = p.frame_id AND o.team <> p.team
)
SELECT c.match_id, c.team, count(*) AS interceptions, count(r.rank) AS checked, count(*) FILTER (WHERE r.rank = 1) AS agreed,
    avg(CASE WHEN r.rank = 1 THEN 1e0 WHEN r.rank > 1 THEN 0e0 END) AS agreement, avg(r.rank) AS mean_rank
FROM cut c LEFT JOIN ranked r ON r.match_id = c.match_id AND r.seq = c.seq AND r.number = r.interceptor_number
GROUP BY c.match_id, c.team
