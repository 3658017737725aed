"""Explicit schemas for tables read as streams, where schema inference is unavailable."""

LINES = """
    l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT,
    l_quantity DECIMAL(18,2), l_extendedprice DECIMAL(18,2),
    l_discount DECIMAL(18,2), l_tax DECIMAL(18,2),
    l_returnflag STRING, l_linestatus STRING,
    l_shipdate DATE, l_commitdate DATE, l_receiptdate DATE,
    l_shipinstruct STRING, l_shipmode STRING, l_comment STRING, loaded_at TIMESTAMP_NTZ
"""

ORDERS = """
    o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DECIMAL(18,2),
    o_orderdate DATE, o_orderpriority STRING, o_clerk STRING, o_shippriority INT,
    o_comment STRING, loaded_at TIMESTAMP_NTZ
"""

CUSTOMER_EXTRACTS = """
    c_custkey BIGINT, extract_ts TIMESTAMP_NTZ, c_name STRING, c_address STRING,
    c_acctbal DECIMAL(18,2), c_mktsegment STRING, loaded_at TIMESTAMP_NTZ
"""
