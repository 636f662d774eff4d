SELECT
    o_orderkey,
    o_custkey,
    o_orderstatus,
    o_totalprice,
    trim(regexp_replace(lower(o_orderpriority), '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'), ' ')
        AS o_orderpriority,
    c_name,
    c_nationkey,
    nullif(c_mktsegment, '') AS c_mktsegment
FROM orders
JOIN customer ON o_custkey = c_custkey
WHERE o_orderdate IS NOT NULL
    AND regexp_matches(o_orderpriority, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]')
    AND c_name <> ''
    AND c_nationkey IS NOT NULL
