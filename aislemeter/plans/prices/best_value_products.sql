SELECT source, category, price_date, weight_unit,
       (row_number() OVER (PARTITION BY source, category, price_date, weight_unit
                           ORDER BY unit_price, product_id))::INT AS place,
       product_id, unit_price, median_unit_price
FROM weighed_prices
QUALIFY place <= 3
