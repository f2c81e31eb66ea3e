-- The lines of usable extracts with their fields, and whether they are good.
-- uses: judged_files
WITH cut AS (
    SELECT
        file_name, kind, recency,
        regexp_replace(line_text, '\r$', '') AS line,
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS pieces
    FROM extract_lines JOIN judged_files USING (file_id)
    WHERE usable
)
SELECT
    file_name, kind, recency, line,
    [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS fields,
    coalesce(if(kind = 'master', fields[2], fields[-1]), '0') AS number,
    array_to_string(pieces, ',') = line
        AND len(pieces) = CASE kind WHEN 'supply' THEN 4 WHEN 'demand' THEN 6 ELSE 3 END
        AND regexp_full_match(number, '[+-]?[0-9]+')
        AND if(kind = 'master', try_cast(number AS INTEGER), try_cast(number AS BIGINT)) IS NOT NULL
        AS good
FROM cut
