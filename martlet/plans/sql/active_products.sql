-- Products not soft-deleted.
SELECT * FROM products WHERE is_deleted = false
