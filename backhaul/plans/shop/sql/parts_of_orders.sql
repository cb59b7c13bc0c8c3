SELECT o_orderkey AS order_key, o_orderpriority AS order_priority, p_partkey AS part_key, p_name AS part_name
FROM lineitem
JOIN orders ON o_orderkey = l_orderkey
JOIN part ON p_partkey = l_partkey
