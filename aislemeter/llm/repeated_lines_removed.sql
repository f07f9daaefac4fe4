WITH lines AS (
    SELECT doc_id, unnest(range(len(parts))) AS number, trim(unnest(parts), E' \t\r' || chr(11) || chr(12)) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), runs AS (
    SELECT doc_id, number, list(line) OVER w AS texts, list(number) OVER w AS numbers
    FROM lines
    WHERE line <> ''
    WINDOW w AS (PARTITION BY doc_id ORDER BY number ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
), repeats AS (
    SELECT doc_id, numbers[:width] AS numbers
    FROM runs, range(1, 4) AS widths(width)
    WHERE width <= len(texts) AND (width = 3 OR strlen(array_to_string(texts[:width], '')) >= 200)
    QUALIFY row_number() OVER (PARTITION BY texts[:width] ORDER BY doc_id, number) > 1
), removed AS (
    SELECT doc_id, list_sort(list_distinct(flatten(list(numbers))))::INT[] AS numbers FROM repeats GROUP BY doc_id
)
SELECT doc_id,
       CASE WHEN numbers IS NULL THEN text ELSE coalesce(array_to_string(
           [part FOR part, i IN string_split(text, chr(10)) IF NOT list_contains(numbers, i - 1)], chr(10)), '')
       END AS text,
       coalesce(numbers, []) AS removed_lines, len(removed_lines)::INT AS n_removed
FROM documents
LEFT JOIN removed USING (doc_id)
