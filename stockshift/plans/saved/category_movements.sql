-- Goods received and returned per month and product category.
-- from_date and to_date (inclusive) limit the scheduled date; without them all moves count, undated ones too.
WITH moved AS (
  SELECT m.picking_id, t.categ_id, sum(m.product_qty) AS received, sum(m.product_uom_qty) AS returned
  FROM stock_move m
  LEFT JOIN product_product v ON v.id = m.product_id
  LEFT JOIN product_template t ON t.id = v.product_tmpl_id
  GROUP BY m.picking_id, t.categ_id
)
SELECT date_format(p.scheduled_date, 'yyyy-MM') AS month,
       d.categ_id AS category_id,
       min(c.name) AS category,
       count_if(startswith(p.name, 'WH/IN/')) AS receipts,
       count_if(startswith(p.name, 'RET/')) AS returns,
       CAST(coalesce(sum(d.received) FILTER (WHERE startswith(p.name, 'WH/IN/')), 0) AS DECIMAL(28,2)) AS received,
       CAST(coalesce(sum(d.returned) FILTER (WHERE startswith(p.name, 'RET/')), 0) AS DECIMAL(28,2)) AS returned
FROM moved d
JOIN stock_picking p ON p.id = d.picking_id
LEFT JOIN product_category c ON c.id = d.categ_id
WHERE (CAST(:from_date AS DATE) IS NULL OR CAST(p.scheduled_date AS DATE) >= CAST(:from_date AS DATE))
  AND (CAST(:to_date AS DATE) IS NULL OR CAST(p.scheduled_date AS DATE) <= CAST(:to_date AS DATE))
GROUP BY date_format(p.scheduled_date, 'yyyy-MM'), d.categ_id
