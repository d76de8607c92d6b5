WITH sizes AS (
    SELECT count(*) AS size FROM investors
    WHERE relationship_manager_id IS NOT NULL
    GROUP BY relationship_manager_id
)
SELECT count(*) AS investors, count(*) - count(relationship_manager_id) AS self_managed,
       avg((relationship_manager_id IS NULL)::INT) AS self_managed_share,
       (SELECT count(*) FROM sizes) AS books,
       (SELECT median(size) FROM sizes) AS median_book_size,
       (SELECT max(size) FROM sizes) AS max_book_size
FROM investors
