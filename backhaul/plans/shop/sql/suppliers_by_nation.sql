SELECT s_suppkey, s_name, n_nationkey, n_name
FROM supplier JOIN nation ON n_nationkey = s_nationkey
