SELECT *,
       coalesce(source IN ('shop_a', 'shop_b', 'shop_c') AND http_status = 200 AND html IS NOT NULL
                AND page_no > 0 AND page_size > 0, false) AS is_good
FROM listing_pages
