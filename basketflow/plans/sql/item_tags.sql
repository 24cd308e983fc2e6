-- Catalog products with pipe-joined flag names.
WITH x AS (SELECT 1)
SELECT p.product_id, p.item_name, p.size,
       CASE WHEN f.item_name IS NULL THEN NULL ELSE concat_ws('|',
           CASE WHEN f.coffee = 1 THEN 'coffee' END, CASE WHEN f.tea = 1 THEN 'tea' END,
           CASE WHEN f.cocoa = 1 THEN 'cocoa' END, CASE WHEN f.dairy = 1 THEN 'dairy' END,
           CASE WHEN f.fruit = 1 THEN 'fruit' END, CASE WHEN f.syrup = 1 THEN 'syrup' END,
           CASE WHEN f.foam = 1 THEN 'foam' END, CASE WHEN f.jelly = 1 THEN 'jelly' END,
           CASE WHEN f.blended = 1 THEN 'blended' END, CASE WHEN f.served_hot = 1 THEN 'served_hot' END,
           CASE WHEN f.served_iced = 1 THEN 'served_iced' END, CASE WHEN f.pastry = 1 THEN 'pastry' END,
           CASE WHEN f.savoury = 1 THEN 'savoury' END, CASE WHEN f.vegan = 1 THEN 'vegan' END) END AS tags
FROM products p LEFT JOIN product_flags f ON f.item_name = p.item_name
