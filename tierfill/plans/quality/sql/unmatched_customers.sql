-- Unlisted customers and the listed name within one edit. DuckDB's levenshtein counts bytes, so it
-- only narrows the pairs, and the edit itself is looked for code point by code point.
-- uses: accepted_orders
WITH unlisted AS (
    SELECT customer_name, count(*) AS order_count, sum(quantity)::BIGINT AS units
    FROM accepted_orders ANTI JOIN customer_tiers USING (customer_name)
    GROUP BY customer_name
), pairs AS (
    SELECT
        u.customer_name,
        m.customer_name AS listed,
        replace(lower(u.customer_name), ' ', '') AS a,
        replace(lower(m.customer_name), ' ', '') AS b
    FROM unlisted u JOIN customer_tiers m ON m.customer_name IS NOT NULL
    WHERE abs(length(a) - length(b)) <= 1 AND levenshtein(a, b) <= 4
), places AS (
    SELECT *, unnest(range(length(a) + 1)) AS i FROM pairs
), nearest AS (
    SELECT customer_name, listed AS suggested_name, (a <> b)::INTEGER AS edits
    FROM places
    WHERE a[:i] = b[:i] AND (a[i + 2:] IN (b[i + 1:], b[i + 2:]) OR a[i + 1:] = b[i + 2:])
    QUALIFY row_number() OVER (PARTITION BY customer_name ORDER BY edits, listed) = 1
)
SELECT * FROM unlisted LEFT JOIN nearest USING (customer_name)
