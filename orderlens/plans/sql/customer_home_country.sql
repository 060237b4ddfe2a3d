SELECT customer_id, country, n_invoices, n_countries FROM (
  SELECT customer_id, country, n_invoices,
         count(*) OVER (PARTITION BY customer_id) AS n_countries,
         row_number() OVER (PARTITION BY customer_id ORDER BY n_invoices DESC, country ASC) AS rn
  FROM (SELECT customer_id, country, count(DISTINCT invoice_no) AS n_invoices FROM sales
        WHERE customer_id IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2))
WHERE rn = 1
