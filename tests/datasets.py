"""Small synthetic datasets covering the data quality issues allowed in the real tables."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

ID = pa.int64()
INT = pa.int32()
TEXT = pa.string()
DAY = pa.date32()
MONEY = pa.decimal128(18, 2)
REAL = pa.float64()
TIME = pa.timestamp("us")
CUSTOMER_ATTRIBUTE_TYPES = {
    "c_name": TEXT,
    "c_address": TEXT,
    "c_acctbal": MONEY,
    "c_mktsegment": TEXT,
}

SCHEMAS = {
    "src_lineitem": {
        **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], ID),
        "l_linenumber": INT,
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], MONEY
        ),
        **dict.fromkeys(["l_returnflag", "l_linestatus"], TEXT),
        **dict.fromkeys(["l_shipdate", "l_commitdate", "l_receiptdate"], DAY),
        **dict.fromkeys(["l_shipinstruct", "l_shipmode", "l_comment"], TEXT),
        "loaded_at": TIME,
    },
    "src_orders": {
        **dict.fromkeys(["o_orderkey", "o_custkey"], ID),
        "o_orderstatus": TEXT,
        "o_orderdate": DAY,
        "loaded_at": TIME,
    },
    "src_products": {
        "p_partkey": ID,
        **dict.fromkeys(["p_mfgr", "p_brand", "p_type"], TEXT),
        "loaded_at": TIME,
    },
    "src_customers": {"c_custkey": ID, **CUSTOMER_ATTRIBUTE_TYPES, "loaded_at": TIME},
    "customer_versions": {
        "c_custkey": ID,
        **CUSTOMER_ATTRIBUTE_TYPES,
        "_start_ts": TIME,
        "_end_ts": TIME,
        "is_current": pa.bool_(),
    },
    "customer_extracts": {
        "c_custkey": ID,
        "extract_ts": TIME,
        **CUSTOMER_ATTRIBUTE_TYPES,
        "loaded_at": TIME,
    },
    "supply_extracts": {
        "ps_partkey": ID,
        "ps_suppkey": ID,
        "extract_ts": TIME,
        "ps_availqty": INT,
        "ps_supplycost": MONEY,
        "ps_comment": TEXT,
    },
    "lineitem": {
        **dict.fromkeys(["l_orderkey", "l_partkey"], ID),
        **dict.fromkeys(["l_quantity", "l_extendedprice", "l_discount"], REAL),
        "l_shipdate": TIME,
    },
    "orders": {"o_orderkey": ID, "o_custkey": ID, "o_orderdate": TIME},
    "part": {"p_partkey": ID},
    "customer": {"c_custkey": ID, "c_nationkey": INT},
    "nation": {"n_nationkey": INT, "n_name": TEXT, "n_regionkey": INT},
    "region": {"r_regionkey": INT, "r_name": TEXT},
}


def write_parquet_file(path, table_name, rows):
    """Write dictionaries to one Parquet file with the table's schema. Missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name])), path)


def write_data_folder(folder, tables):
    """Write every table to ``folder``. Those missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_parquet_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_edge_case_tables(seed=0, start_date=date(1992, 1, 2), days=1000):
    """Generate low-cardinality tables with frequent nulls, ties, duplicates and offsetting credits.

    Orders span ``days`` days from ``start_date``. With ``days=0``, all order dates are null.
    """
    rng = random.Random(seed)

    def pick(*values):
        return rng.choice(values)

    def random_decimal(*values):
        value = pick(None, *values)
        return value and Decimal(value)

    def random_date(margin_days=0):
        offset = rng.randrange(-margin_days, max(days, 1) + margin_days)
        return pick(None, start_date, *[start_date + timedelta(days=offset)] * 8)

    def random_load_ts():
        run_boundary = pick(
            datetime(1994, 7, 1), datetime(1994, 10, 1), datetime(1995, 4, 1)
        )
        random_hour = datetime(1992, 1, 1) + timedelta(hours=rng.randrange(30_000))
        return pick(run_boundary, *[random_hour] * 9)

    def random_version_ts():
        base_ts = pick(
            datetime(1992, 10, 25), datetime(1993, 1, 1), datetime(1994, 1, 1)
        )
        return base_ts + timedelta(
            days=pick(0, 0, 1, 140), seconds=pick(0, 0, 0.5, 60, 90, 7200)
        )

    def random_attributes():
        return {
            "c_name": pick(*["Ash"] * 12, "ash", "Ash ", "Ａ", "\U0001f4e6", None),
            "c_address": pick(*["1 Row"] * 12, "", None),
            "c_acctbal": random_decimal(*["10.00"] * 12, "-0.01"),
            "c_mktsegment": pick(*["trade"] * 4, "Trade", "", None),
        }

    def random_key(num_keys):
        return pick(None, 1, 1, *[rng.randrange(1, num_keys + 3)] * 9)

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8)
        return rng.sample(rows, len(rows))

    orders = [
        {
            "o_orderkey": 2**33 + index,
            "o_custkey": random_key(30),
            "o_orderstatus": ("D", "W", "X", "d", None)[index % 5],
            "o_orderdate": random_date() if days else None,
            "loaded_at": random_load_ts(),
        }
        for index in range(120)
    ]
    quantities = ("0.10", "0.20", "-0.30", "0", "5", "5", "6", "-5")
    lines = [
        {
            "l_orderkey": 2**33 + rng.randrange(125),
            "l_linenumber": index,
            "l_partkey": random_key(14),
            "l_quantity": random_decimal(*quantities, pick("7", "900")),
            "l_extendedprice": random_decimal("0.10", "0.20", "-0.30", "100", "100"),
            "l_discount": random_decimal("0", "0", "0.05", "1", "5"),
            "l_returnflag": ("S", "S", "C", "", None)[index % 5],
            "l_linestatus": ("D", "W", "X", None)[index % 4],
            "l_shipdate": random_date(margin_days=3),
            "l_receiptdate": start_date + timedelta(days=3 * index),
            "l_shipmode": pick("van", None),
            "l_comment": pick("van", "", "NULL", None),
            "loaded_at": random_load_ts(),
        }
        for index in range(400)
    ]
    for line in lines[:60]:
        swapped = {"l_shipmode": line["l_comment"], "l_comment": line["l_shipmode"]}
        correction = pick(
            {},
            swapped,
            {"l_discount": random_decimal("0.10")},
            {"l_shipdate": random_date()},
        )
        reloaded_at = line["loaded_at"] + timedelta(
            days=pick(0, 40, 400), microseconds=1
        )
        lines.append(line | correction | {"loaded_at": reloaded_at})
    products = [
        {"p_partkey": part_key, "loaded_at": random_load_ts()}
        | {column: pick("a", "A", None) for column in ("p_mfgr", "p_brand", "p_type")}
        for part_key in (*range(1, 15), 98, 99)
    ]
    customers = [
        {
            "c_custkey": customer_key,
            **random_attributes(),
            "loaded_at": random_load_ts(),
        }
        for customer_key in (*range(1, 31), 99)
    ]
    versions = [
        {
            "c_custkey": random_key(20),
            **random_attributes(),
            "_start_ts": random_version_ts(),
            "_end_ts": pick(None, random_version_ts(), random_version_ts()),
            "is_current": pick(True, False, False),
        }
        for _ in range(110)
    ]
    timestamps = [
        datetime(1994, 7, 1),
        datetime(1994, 10, 16),
        datetime(1994, 10, 16, 0, 0, 0, 250),
    ]
    customer_extracts = [
        {
            "c_custkey": random_key(30),
            "extract_ts": pick(*timestamps),
            **random_attributes(),
        }
        | {"loaded_at": pick(*timestamps)}
        for _ in range(100)
    ]
    customer_extracts.append(
        {"extract_ts": datetime(1994, 8, 1), "loaded_at": timestamps[0]}
    )
    supply_extracts = [
        {
            "ps_partkey": part_key,
            "ps_suppkey": supplier_key,
            "extract_ts": extract_ts,
            "ps_availqty": pick(*[5] * 6, 6, None),
            "ps_supplycost": random_decimal(*["2.50"] * 5, "2.75", "0"),
            "ps_comment": pick("old", "new", None),
        }
        for part_key in range(1, 8)
        for supplier_key in range(1, 4)
        for extract_ts in (datetime(1994, 4, 1), *timestamps)
        if rng.random() < 0.75
    ]

    def with_random_hour(day):
        return day and datetime(day.year, day.month, day.day, pick(0, 23))

    return {
        "src_orders": orders,
        "src_lineitem": with_duplicates(lines),
        "src_products": products,
        "src_customers": customers,
        "customer_versions": with_duplicates(versions),
        "customer_extracts": with_duplicates(customer_extracts),
        "supply_extracts": with_duplicates(supply_extracts),
        "orders": [
            order | {"o_orderdate": with_random_hour(order["o_orderdate"])}
            for order in orders
        ],
        "lineitem": [
            line
            | {
                "l_quantity": pick(None, 1.0, -1.0, 2.5),
                "l_extendedprice": pick(None, 10.0, -4.5) if index else float("nan"),
                "l_discount": pick(None, 0.0, 0.25, 2.0) if index else 0.0,
                "l_shipdate": with_random_hour(line["l_shipdate"]),
            }
            for index, line in enumerate(lines[:150])
        ],
        "part": products,
        "customer": [
            row | {"c_nationkey": pick(None, 0, 1, 2, 77)} for row in customers
        ],
        "nation": [
            {"n_nationkey": n, "n_name": f"N{n}", "n_regionkey": n % 2}
            for n in range(4)
        ],
        "region": [{"r_regionkey": n, "r_name": f"R{n}"} for n in range(3)],
    }
