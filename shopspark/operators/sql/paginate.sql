-- Third page of ten products by id.
SELECT row_number() OVER (ORDER BY id) AS rank, id, 3 AS page, 10 AS page_size,
       (SELECT count(*) FROM products) AS total_items, CAST(ceil((SELECT count(*) FROM products) / 10.0) AS BIGINT) AS total_pages
FROM products ORDER BY id LIMIT 10 OFFSET 20
