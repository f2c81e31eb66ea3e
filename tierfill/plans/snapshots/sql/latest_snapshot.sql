-- The newest usable file of each kind.
-- uses: judged_files
SELECT
    kind, file_name, modified_at,
    count(*) OVER (PARTITION BY kind) AS candidates,
    (SELECT count(*) FROM extract_lines l WHERE l.file_id = f.file_id) AS line_count
FROM judged_files f
WHERE usable
QUALIFY recency = 1
