-- A line goes if over 2% of its source's pages have it, and at least 3. Sources are not URLs here.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, coalesce(source, '') AS host,
           count(*) OVER (PARTITION BY coalesce(source, '')) AS host_pages,
           string_split(coalesce(text, ''), chr(10)) AS parts
    FROM documents
), lines AS (
    SELECT * EXCLUDE (parts, text), unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM numbered
), judged AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           count(DISTINCT page) OVER (PARTITION BY host, content) AS line_pages,
           content <> '' AND line_pages >= 3 AND line_pages / host_pages > 0.02 AS dropped
    FROM lines
), rebuilt AS (
    SELECT page, string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped) AS remaining,
           count(*) FILTER (dropped) AS n_dropped
    FROM judged GROUP BY page
)
SELECT doc_id, source, IF(n_dropped > 0, coalesce(remaining, ''), text) AS text,
       IF(numbered.text <> '', len(parts), 0) AS n_lines, n_dropped
FROM numbered JOIN rebuilt USING (page)
