WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS tokens,
        [('0x' || substr(sha256('1:' || doc_id), 8 * place + 1, 8))::BIGINT FOR place IN range(4)] AS draws
    FROM documents
),
cut AS (
    SELECT
        *,
        len(tokens) AS n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS first_cut,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS second_cut,
        CASE
            WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form
    FROM drawn
),
parts AS (
    SELECT
        doc_id, whole, n, form,
        coalesce(array_to_string(tokens[1:first_cut], ''), '') AS head,
        coalesce(array_to_string(tokens[first_cut + 1:second_cut], ''), '') AS middle,
        coalesce(array_to_string(tokens[second_cut + 1:n], ''), '') AS tail
    FROM cut
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM parts
