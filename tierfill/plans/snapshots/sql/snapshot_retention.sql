-- uses: judged_files, scan_demand_extracts, scan_supply_extracts, snapshot_archive
WITH records AS (
    SELECT file_name FROM scan_demand_extracts UNION ALL SELECT file_name FROM scan_supply_extracts
)
SELECT kind, file_name, modified_at,
    (SELECT count(*) FROM records WHERE records.file_name = f.file_name) AS row_count,
    (SELECT count(*) FROM snapshot_archive WHERE from_file = f.file_name) AS stored_rows,
    recency <= 2 AS in_drop_folder
FROM judged_files f WHERE usable AND kind <> 'master'
