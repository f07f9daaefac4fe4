SELECT * FROM daily_price_report
