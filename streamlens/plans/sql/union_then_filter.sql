-- Line items over 45 units from the union of the odd and the even line-number streams.
SELECT l_orderkey, l_linenumber, l_quantity FROM (
  SELECT * FROM lineitem WHERE l_linenumber % 2 = 1
  UNION ALL
  SELECT * FROM lineitem WHERE l_linenumber % 2 = 0
) WHERE l_quantity > 45
