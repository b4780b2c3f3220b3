-- Products projected onto name, price and stock.
SELECT name, price, stock FROM products
