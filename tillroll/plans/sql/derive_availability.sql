SELECT unnamed_0 AS product_row, availability,
       CASE WHEN availability = 'available' THEN TRUE
            WHEN availability = 'removed' THEN FALSE END AS still_available
FROM products
