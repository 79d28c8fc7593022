-- Listing fetches that cannot be scanned.
SELECT page_id, url, http_status, html IS NOT NULL AS has_body
FROM listing_pages WHERE http_status <> 200 OR html IS NULL
