-- Each rule captures a quantity, a weight and a unit, and a space in it stands for any run of white space.
WITH rules (rule_no, pattern) AS (
    VALUES (1, '([0-9]+)() (un|pieces|dozen|meia dúzia|par|rolos|doses)'),
           (2, '([0-9]+)() (mt|m)'),
           (3, '([0-9]+) x ([0-9]+) (cl|ml)'),
           (4, '([0-9]+) x ([0-9]+(?:\.[0-9]+)?) (kg|g|l|ml)'),
           (5, '()([0-9]+(?:\.[0-9]+)?) (kg|g|l|ml)')
), spaced_rules AS (
    SELECT rule_no, replace(pattern, ' ', '[\t-\r\x85\pZ]*') AS pattern FROM rules
), decided AS (
    SELECT product_name, arg_min(pattern, rule_no) AS pattern
    FROM product_names
    LEFT JOIN spaced_rules
           ON regexp_matches(product_name, pattern) AND NOT (rule_no = 2 AND contains(product_name, 'ml'))
    GROUP BY product_name
), captured AS (
    SELECT product_name, regexp_extract(product_name, pattern, 1) AS pieces,
           regexp_extract(product_name, pattern, 2) AS weight, regexp_extract(product_name, pattern, 3) AS unit
    FROM decided
)
SELECT product_name,
       CASE WHEN unit IN ('dozen', 'meia dúzia') THEN 12 * try_cast(pieces AS DOUBLE)
            ELSE try_cast(weight AS DOUBLE) END AS weight_value,
       unit AS weight_unit,
       try_cast(pieces AS BIGINT) AS quantity
FROM captured
