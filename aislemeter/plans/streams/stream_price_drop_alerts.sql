SELECT source, product_id, price_date, cents, previous_date, previous_cents
FROM price_changes
WHERE 5 * cents <= 4 * previous_cents
