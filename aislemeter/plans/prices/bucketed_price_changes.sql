SELECT * FROM price_changes
