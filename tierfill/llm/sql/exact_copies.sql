-- Texts that differ in white space alone form a group, of which the longest stays.
WITH squeezed AS (
    SELECT doc_id, length(coalesce(text, '')) AS characters,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(content) AS text_sha256
FROM squeezed
WINDOW best_first AS (PARTITION BY content ORDER BY characters DESC, doc_id NULLS LAST)
