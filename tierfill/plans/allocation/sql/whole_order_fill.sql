-- Each queue walked order by order, taking whatever still fits whole.
-- uses: fifo_sequence, customer_pools
WITH RECURSIVE walk (priority, customer_name, queue_no, allocated_qty, pool_left) AS (
    SELECT priority, customer_name, 0::BIGINT, 0::BIGINT, pool FROM customer_pools
    UNION ALL
    SELECT
        priority, customer_name, o.queue_no,
        if(quantity <= pool_left, quantity, 0),
        pool_left - if(quantity <= pool_left, quantity, 0)
    FROM walk w JOIN fifo_sequence o USING (priority, customer_name)
    WHERE o.queue_no = w.queue_no + 1
)
SELECT
    priority, customer_name, queue_no, week, order_id, quantity, allocated_qty, pool_left,
    if(allocated_qty = quantity, 'Full', 'Unfulfilled') AS status
FROM fifo_sequence JOIN walk USING (priority, customer_name, queue_no)
