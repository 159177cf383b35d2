-- Checks of the order store that go beyond the nine standard ones.
-- Each query gives one row: check_name, expected, actual, result.
;

-- Every customer of a stored order is in the customer master.
SELECT 'stored_customers_exist', 0, count(*), CASE count(*) WHEN 0 THEN 'PASS' ELSE 'FAIL' END
FROM order_store s LEFT ANTI JOIN customer_ref c ON s.customer_id = c.customer_id
WHERE s.customer_id IS NOT NULL;

-- Every landed batch has reached the store.
SELECT 'batches_are_loaded', 0, count(*), CASE count(*) WHEN 0 THEN 'PASS' ELSE 'FAIL' END
FROM (SELECT batch_date FROM order_feed EXCEPT SELECT batch_date FROM order_store);

-- No order is stored that only failed validation.
SELECT 'failed_orders_not_stored', 0, count(*), CASE count(*) WHEN 0 THEN 'PASS' ELSE 'FAIL' END
FROM (
  SELECT order_id FROM order_store
  INTERSECT SELECT order_id FROM violation_log WHERE order_id IS NOT NULL
  EXCEPT SELECT order_id FROM valid_orders
);
