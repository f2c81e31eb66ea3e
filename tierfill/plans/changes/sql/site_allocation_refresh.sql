-- Every site's order report after both change feeds.
-- uses: site_report_variants
SELECT * EXCLUDE (variant) FROM site_report_variants WHERE variant = 'refreshed'
