SELECT product_row, weight_kg,
       CASE WHEN weight_kg IS NULL THEN NULL
            WHEN weight_kg < 1 THEN 'small'
            WHEN weight_kg < 10 THEN 'medium'
            WHEN weight_kg < 40 THEN 'large'
            ELSE 'freight' END AS weight_class
FROM normalize_weights
