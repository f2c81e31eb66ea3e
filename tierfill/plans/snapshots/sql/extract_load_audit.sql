-- Every file with its lines by verdict.
-- uses: judged_files, judged_lines
SELECT
    file_name, f.kind, usable,
    (SELECT count(*) FROM extract_lines l WHERE l.file_id = f.file_id) AS line_count,
    count(*) FILTER (line = '') AS blank_lines,
    count(*) FILTER (good) AS good_lines,
    count(*) FILTER (line <> '' AND NOT good) AS malformed_lines
FROM judged_files f LEFT JOIN judged_lines USING (file_name)
GROUP BY file_id, file_name, f.kind, usable
