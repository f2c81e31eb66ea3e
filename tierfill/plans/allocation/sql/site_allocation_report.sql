-- The order report with every site as a plan of its own.
-- uses: site_report_variants
SELECT * EXCLUDE (variant) FROM site_report_variants WHERE variant = 'exported'
