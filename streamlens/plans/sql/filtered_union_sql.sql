-- Odd line items over 45 units and even ones under 2, as a bag union.
SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem WHERE l_linenumber % 2 = 1 AND l_quantity > 45
UNION ALL
SELECT l_orderkey, l_linenumber, l_quantity FROM lineitem WHERE l_linenumber % 2 = 0 AND l_quantity < 2
