WITH RECURSIVE $typed,
uses AS (
    SELECT DISTINCT id, [order_id, product_id, customer_id] AS sale FROM typed
    WHERE id IS NOT NULL AND trim(order_id, ' ') <> '' AND trim(product_id, ' ') <> '' AND trim(customer_id, ' ') <> ''
),
links AS (SELECT a.id AS here, b.id AS there FROM uses a JOIN uses b USING (sale) WHERE a.id <> b.id),
reach AS (FROM links UNION SELECT reach.here, links.there FROM reach JOIN links ON links.here = reach.there),
members AS (SELECT here AS id, min(there) AS cluster_id FROM reach GROUP BY here),
sizes AS (
    SELECT cluster_id, count(DISTINCT id) AS cluster_ids, count(DISTINCT sale) AS cluster_sales
    FROM members JOIN uses USING (id) GROUP BY cluster_id
)
SELECT id AS row_id, cluster_id, cluster_ids, cluster_sales FROM members JOIN sizes USING (cluster_id)
