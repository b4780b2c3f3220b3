-- Per category over one year: distinct realised orders, units and line revenue, ranked by revenue.
WITH agg AS (
  SELECT c.id AS cid, c.name AS category, count(DISTINCT o.id) AS order_count,
         CAST(sum(l.quantity) AS BIGINT) AS items_sold, CAST(sum(l.price * l.quantity) AS DECIMAL(20,2)) AS revenue
  FROM purchase_lines l JOIN purchases o ON o.id = l.order_id
  JOIN products p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id
  WHERE o.status IN ('delivered', 'completed') AND o.created_at >= TIMESTAMPTZ '2027-01-01 00:00:00+00' - INTERVAL 365 DAY
  GROUP BY c.id, c.name)
SELECT category, CAST(row_number() OVER (ORDER BY revenue DESC, category, cid) AS INT) AS rank, order_count,
       items_sold, revenue
FROM agg
