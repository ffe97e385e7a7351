-- Funnel report on the zero-filled (manager, club) x source grid of period leads.
WITH
lv AS (
  SELECT trim(lead_id) AS lead_id, try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') AS ts,
         coalesce(nullif(trim(d_utm_source), ''), 'unknown_source') AS src,
         trim(l_manager_id) AS mid, trim(l_client_id) AS cid
  FROM leads WHERE try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') IS NOT NULL),
p AS (
  SELECT trim(transaction_id) AS tid, try_strptime(trim(created_at), '%Y-%m-%d %H:%M:%S') AS ts,
         try_cast(nullif(trim(m_real_amount), '') AS DECIMAL(18,2)) AS amt, trim(l_client_id) AS cid
  FROM (SELECT DISTINCT * FROM payments)),
pv AS (SELECT * FROM p WHERE ts IS NOT NULL AND amt IS NOT NULL),
period AS (SELECT * FROM lv WHERE ts >= (SELECT max(ts) FROM lv) - INTERVAL 10 DAY),
mg AS (
  SELECT trim(manager_id) AS manager_id, trim(d_manager) AS d_manager, trim(d_club) AS d_club FROM managers
  UNION ALL
  SELECT DISTINCT mid, mid, 'unknown club' FROM lv
  WHERE NOT EXISTS (SELECT 1 FROM managers m WHERE trim(m.manager_id) = lv.mid)),
ev AS (SELECT cid, ts, 0 AS kind, lead_id AS eid FROM lv UNION ALL SELECT cid, ts, 1, tid FROM pv),
evl AS (SELECT *, lag(kind) OVER w AS pk, lag(ts) OVER w AS pts FROM ev
        WINDOW w AS (PARTITION BY cid ORDER BY ts, kind, eid)),
conv AS (SELECT DISTINCT cid FROM evl WHERE kind = 1 AND pk = 0 AND epoch(ts) - epoch(pts) <= 604800),
ls AS (SELECT cid, count(*) AS n, min(ts) AS fl FROM lv GROUP BY cid),
ps AS (SELECT cid, min(ts) AS fp, sum(amt) AS inc FROM pv GROUP BY cid),
flags AS (
  SELECT ls.cid, (n = 1 AND (fp IS NULL OR fp >= fl)) AS is_new, conv.cid IS NOT NULL AS converts,
         coalesce(inc, 0) AS inc
  FROM ls LEFT JOIN ps ON ps.cid = ls.cid LEFT JOIN conv ON conv.cid = ls.cid),
facts AS (
  SELECT mg.d_manager, mg.d_club, period.src AS d_utm_source,
         EXISTS (SELECT 1 FROM crm_clients c WHERE trim(c.client_id) = period.cid) AS in_crm,
         coalesce(f.is_new, false) AS is_new, coalesce(f.converts, false) AS converts, coalesce(f.inc, 0) AS inc
  FROM period JOIN mg ON period.mid = mg.manager_id LEFT JOIN flags f ON f.cid = period.cid),
cells AS (
  SELECT d_manager, d_club, d_utm_source, count(*) AS leads,
         count(*) FILTER (WHERE NOT in_crm) AS trash_leads,
         count(*) FILTER (WHERE is_new) AS new_leads,
         count(*) FILTER (WHERE converts) AS customers,
         count(*) FILTER (WHERE is_new AND converts) AS new_customers,
         sum(CASE WHEN is_new AND converts THEN inc ELSE 0 END) AS fresh_income
  FROM facts GROUP BY d_manager, d_club, d_utm_source),
grid AS (SELECT * FROM (SELECT DISTINCT d_manager, d_club FROM facts)
         CROSS JOIN (SELECT DISTINCT d_utm_source FROM facts))
SELECT g.d_manager, g.d_club, g.d_utm_source,
       coalesce(leads, 0)::BIGINT AS leads, coalesce(trash_leads, 0)::BIGINT AS trash_leads,
       coalesce(new_leads, 0)::BIGINT AS new_leads, coalesce(customers, 0)::BIGINT AS customers,
       coalesce(new_customers, 0)::BIGINT AS new_customers,
       coalesce(fresh_income, 0)::DECIMAL(18,2) AS fresh_income
FROM grid g LEFT JOIN cells c
  ON c.d_manager = g.d_manager AND c.d_club = g.d_club AND c.d_utm_source = g.d_utm_source
