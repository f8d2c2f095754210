SELECT as_of, product_loads.*
FROM (SELECT unnest(['2021-12-31', '2022-07-01', '2023-03-15', '2030-01-01'])::TIMESTAMP AS as_of),
     product_loads
WHERE loaded_at = (SELECT max(loaded_at) FROM product_loads WHERE loaded_at <= as_of)
