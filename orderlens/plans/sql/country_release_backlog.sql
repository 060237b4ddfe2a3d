, arrivals AS (
  SELECT country_id, min(landed_at) AS arrived_at
  FROM (SELECT CASE WHEN regexp_full_match(trim(country_id), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(country_id) AS INTEGER) END AS country_id, landed_at FROM country_feed)
  WHERE country_id IS NOT NULL GROUP BY country_id
)
SELECT a.country_id, a.arrived_at,
       (SELECT count(*) FROM located l WHERE l.country_id = a.country_id
          AND (l.invoice_ts IS NULL OR l.invoice_ts < CAST(a.arrived_at AS TIMESTAMP))) AS n_waiting_lines
FROM arrivals a WHERE a.arrived_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00'
