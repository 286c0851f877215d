SELECT "index", date_uuid, user_uuid, card_number, store_code, product_code,
       CAST(product_quantity AS SMALLINT) AS product_quantity
FROM orders_table
