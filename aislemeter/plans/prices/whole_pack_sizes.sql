WITH names AS (
    SELECT product_name, regexp_replace(lower(strip_accents(product_name)), '[\t-\r\x85\pZ]', ' ', 'g') AS folded,
           '(?:([0-9]+(?:[.,][0-9]+)?) *[x×] *)?([0-9]+(?:[.,][0-9]+)?) *' AS numbers
    FROM product_names
), stated AS (
    SELECT product_name, numbers, coalesce(
        nullif(regexp_extract(folded, numbers || '(kg|quilos?|gr?|gramas?|lt?|litros?|[dcm]l)([^\pL\p{Nd}]|$)'), ''),
        regexp_extract(folded, numbers
            || '(un|units?|unidades?|pieces?|rolos?|doses?|par|pares|dozen|duzias?|meia *duzia)([^\pL\p{Nd}]|$)')
    ) AS size
    FROM names
), parts AS (
    SELECT product_name, regexp_extract(size, numbers || '([a-z]+)', 3) AS word,
           try_cast(replace(regexp_extract(size, numbers, 1), ',', '.') AS DOUBLE) AS times,
           try_cast(replace(regexp_extract(size, numbers, 2), ',', '.') AS DOUBLE) AS number
    FROM stated
    WHERE size <> ''
)
SELECT product_name,
       coalesce(times, 1) * number * CASE
           WHEN word SIMILAR TO 'kg|q.*|l.*' THEN 1000 WHEN word = 'dl' THEN 100 WHEN word = 'cl' THEN 10
           WHEN word SIMILAR TO 'dozen|duzias?' THEN 12 WHEN word LIKE 'meia%' THEN 6 ELSE 1 END AS contents,
       CASE WHEN word SIMILAR TO '[kqg].*' THEN 'g' WHEN word SIMILAR TO 'l.*|.l' THEN 'ml' ELSE 'piece' END
           AS contents_unit
FROM parts
