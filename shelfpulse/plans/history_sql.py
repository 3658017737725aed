"""The history queries in DuckDB SQL. A recursive CTE replays merges one extract at a time."""

ATTRIBUTES = "c_name, c_address, c_acctbal, c_mktsegment"
_ATTRIBUTE_NAMES = ATTRIBUTES.split(", ")
_COLUMNS = f"c_custkey, {ATTRIBUTES}, _start_ts, _end_ts, is_current"
_ATTRIBUTES_MATCH = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM offer.{name}" for name in _ATTRIBUTE_NAMES
)
_ATTRIBUTES_DIFFER = " OR ".join(
    f"held.{name} <> offer.{name}" for name in _ATTRIBUTE_NAMES
)


def _merge_states_sql(inequality_op: str, anti_join_condition: str) -> str:
    """Build the ``states`` CTE, which holds the table state after each extract is merged.

    A ``clock`` sentinel row keeps the recursion running when the table is empty.
    """
    change_condition = " OR ".join(
        f"held.{name} {inequality_op} offer.{name}" for name in _ATTRIBUTE_NAMES
    )
    return f"""
        WITH RECURSIVE times AS (
            SELECT extract_ts, row_number() OVER (ORDER BY extract_ts) AS step
            FROM (SELECT DISTINCT extract_ts FROM customer_extracts)),
        offers AS MATERIALIZED (
            SELECT * FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM customer_extracts)
            JOIN times USING (extract_ts)
            QUALIFY count(c_custkey) OVER (PARTITION BY step, c_custkey) = 1),
        replay AS (
            (SELECT 0::BIGINT AS step, 'kept' AS outcome, _end_ts AS old_end, {_COLUMNS}
             FROM customer_versions
             UNION ALL BY NAME SELECT 0::BIGINT AS step, 'clock' AS outcome)
            UNION ALL
            (SELECT step + 1, CASE WHEN closes THEN 'closed' WHEN outcome = 'clock' THEN 'clock'
                                   ELSE 'kept' END,
                    _end_ts, c_custkey, {ATTRIBUTES}, _start_ts, if(closes, extract_ts, _end_ts),
                    is_current AND NOT closes
             FROM (SELECT held.*, times.extract_ts,
                          coalesce(is_current AND offer.step > 0 AND ({change_condition}), false) AS closes
                   FROM replay held JOIN times ON times.step = held.step + 1
                   LEFT JOIN offers offer
                     ON offer.step = times.step AND offer.c_custkey = held.c_custkey)
             UNION ALL
             SELECT step, 'inserted', NULL, c_custkey, {ATTRIBUTES}, extract_ts, NULL, true
             FROM offers offer ANTI JOIN replay held
               ON held.c_custkey = offer.c_custkey AND {anti_join_condition.format(differs=change_condition)}
             WHERE step - 1 IN (SELECT step FROM replay WHERE outcome = 'clock'))),
        states AS (SELECT * FROM replay WHERE outcome <> 'clock')"""


_FULL_MERGES = _merge_states_sql(
    "IS DISTINCT FROM", "held.is_current AND NOT ({differs})"
)
_FINAL_STATE = (
    f"SELECT {_COLUMNS} FROM states WHERE step = (SELECT count(*) FROM times)"
)

SCD2_CLOSE_ONLY_SQL = f"{_merge_states_sql('<>', 'true')} {_FINAL_STATE}"

SCD2_FULL_SQL = f"{_FULL_MERGES} {_FINAL_STATE}"

SCD2_CHANGE_FEED_SQL = f"""
    {_FULL_MERGES}
    SELECT {_COLUMNS}, if(outcome = 'closed', 'update_postimage', 'insert') AS _change_type,
           step AS _commit_version
    FROM states WHERE outcome <> 'kept'
    UNION ALL
    SELECT c_custkey, {ATTRIBUTES}, _start_ts, old_end, true, 'update_preimage', step
    FROM states WHERE outcome = 'closed'"""

CHANGE_FEED_TOTALS_SQL = f"""
    {_FULL_MERGES}
    SELECT extract_ts, c_mktsegment, count(*) AS current_rows,
           coalesce(sum(c_acctbal), 0)::DOUBLE AS total_balance
    FROM states JOIN times USING (step) WHERE is_current GROUP BY ALL"""

SCD2_COMPOSITE_KEY_SQL = """
    WITH openers AS (
        SELECT * FROM (SELECT DISTINCT * FROM supply_extracts)
        WINDOW own AS (PARTITION BY ps_partkey, ps_suppkey ORDER BY extract_ts)
        QUALIFY row_number() OVER own = 1
             OR ps_availqty IS DISTINCT FROM lag(ps_availqty) OVER own
             OR ps_supplycost IS DISTINCT FROM lag(ps_supplycost) OVER own)
    SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, ps_comment, extract_ts AS valid_from,
           lead(extract_ts) OVER (PARTITION BY ps_partkey, ps_suppkey ORDER BY extract_ts)
               AS valid_to,
           valid_to IS NULL AS is_active
    FROM openers"""

SCD2_RETIRE_MISSING_SQL = """
    WITH listed AS (
        SELECT *, dense_rank() OVER (ORDER BY extract_ts) AS step
        FROM (SELECT DISTINCT * FROM supply_extracts)),
    islands AS (
        SELECT *, step - row_number() OVER (
            PARTITION BY ps_partkey, ps_suppkey, ps_availqty, ps_supplycost ORDER BY step) AS island
        FROM listed),
    runs AS (
        SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, island,
               min(extract_ts) AS _start_ts, max(step) + 1 AS step
        FROM islands GROUP BY ALL)
    SELECT ps_partkey, ps_suppkey, ps_availqty, ps_supplycost, _start_ts, extract_ts AS _end_ts,
           extract_ts IS NULL AS is_current,
           CASE WHEN again THEN 'changed' WHEN extract_ts IS NOT NULL THEN 'missing' END
               AS end_reason
    FROM runs
    LEFT JOIN (SELECT DISTINCT step, extract_ts FROM listed) USING (step)
    LEFT JOIN (SELECT ps_partkey, ps_suppkey, step, true AS again FROM listed)
        USING (ps_partkey, ps_suppkey, step)"""

EXTRACT_VALIDATION_SQL = f"""
    WITH judged AS (
        SELECT extract_ts, c_custkey,
               count(DISTINCT ({ATTRIBUTES})) OVER (PARTITION BY extract_ts, c_custkey) > 1 AS clash
        FROM customer_extracts)
    SELECT extract_ts, count(*) AS received, count(*) - count(c_custkey) AS null_key_rows,
           count(c_custkey) FILTER (clash) AS clashing_rows,
           count(c_custkey) FILTER (NOT clash) - count(DISTINCT c_custkey) FILTER (NOT clash)
               AS repeated_rows,
           count(DISTINCT c_custkey) FILTER (NOT clash) AS accepted
    FROM judged GROUP BY extract_ts"""

HISTORY_SAMPLE_SQL = f"""
    SELECT * FROM customer_versions
    ORDER BY c_custkey, _start_ts, _end_ts, is_current, {ATTRIBUTES} LIMIT 100"""

HISTORY_AS_OF_SQL = f"""
    SELECT as_of, c_custkey, {ATTRIBUTES}, _start_ts
    FROM (SELECT *, unnest([TIMESTAMP '1993-01-01', TIMESTAMP '1994-01-01']) AS as_of
          FROM customer_versions)
    WHERE c_custkey IS NOT NULL AND _start_ts <= as_of AND (_end_ts IS NULL OR _end_ts > as_of)
    QUALIFY row_number() OVER (
        PARTITION BY as_of, c_custkey ORDER BY _start_ts DESC, {ATTRIBUTES}) = 1"""

ORDERS_AS_OF_SEGMENT_SQL = """
    SELECT o_orderkey, o_custkey, o_orderdate, _start_ts AS version_start, c_mktsegment
    FROM src_orders LEFT JOIN customer_versions
      ON c_custkey = o_custkey AND _start_ts <= o_orderdate
     AND coalesce(_end_ts, 'infinity') > o_orderdate
    QUALIFY row_number() OVER (PARTITION BY o_orderkey ORDER BY _start_ts DESC, c_mktsegment) = 1"""

HISTORY_AUDIT_SQL = """
    WITH periods AS (
        SELECT *, coalesce(_end_ts, 'infinity') AS ends, ends <= _start_ts AS void
        FROM customer_versions WHERE c_custkey IS NOT NULL),
    chained AS (
        SELECT *, max(ends) OVER (PARTITION BY c_custkey, void ORDER BY _start_ts, ends
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
        FROM periods)
    SELECT c_custkey, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (is_current <> (_end_ts IS NULL)) AS flag_errors,
           count(*) FILTER (void) AS void_rows,
           count(*) FILTER (NOT void AND _start_ts < reached) AS overlap_rows,
           count(*) FILTER (NOT void AND _start_ts > reached) AS gap_rows,
           current_rows = 1 AND flag_errors + void_rows + overlap_rows + gap_rows = 0 AS sound
    FROM chained GROUP BY c_custkey"""

HISTORY_DRIFT_SQL = f"""
    WITH sound AS (
        SELECT * FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM customer_extracts)
        QUALIFY count(c_custkey) OVER (PARTITION BY extract_ts, c_custkey) = 1),
    offer AS (FROM sound QUALIFY extract_ts = max(extract_ts) OVER (PARTITION BY c_custkey)),
    held AS (FROM customer_versions WHERE c_custkey IS NOT NULL)
    SELECT c_custkey, count(_start_ts) AS stored_rows, count(*) FILTER (is_current) AS current_rows,
           count(*) FILTER (is_current AND {_ATTRIBUTES_MATCH}) AS agreeing_rows,
           CASE WHEN count(extract_ts) = 0 THEN 'unlisted' WHEN stored_rows = 0 THEN 'new'
                WHEN current_rows = 0 THEN 'closed' WHEN agreeing_rows = current_rows THEN 'in_step'
                ELSE 'stale' END AS status
    FROM held FULL JOIN offer USING (c_custkey) GROUP BY c_custkey"""

_DEDUPLICATED_VERSIONS = f"""
    SELECT * FROM customer_versions
    WHERE c_custkey IS NOT NULL AND coalesce(_end_ts, 'infinity') > _start_ts
    QUALIFY row_number() OVER (
        PARTITION BY c_custkey, _start_ts ORDER BY _end_ts DESC NULLS FIRST, {ATTRIBUTES}) = 1"""

_ATTRIBUTE_CHANGES = " UNION ALL ".join(
    f"""
    SELECT c_custkey, _start_ts, '{name}' AS attribute, {name}::VARCHAR AS becomes,
           lag(becomes) OVER own AS was
    FROM kept WINDOW own AS (PARTITION BY c_custkey ORDER BY _start_ts)
    QUALIFY row_number() OVER own > 1 AND becomes IS DISTINCT FROM was"""
    for name in _ATTRIBUTE_NAMES
)

HISTORY_CHANGE_CAUSES_SQL = f"""
    WITH kept AS ({_DEDUPLICATED_VERSIONS}),
    steps AS (SELECT *, count(*) OVER (PARTITION BY c_custkey, _start_ts) AS moved FROM ({_ATTRIBUTE_CHANGES}))
    SELECT year(_start_ts)::INT AS change_year, attribute, count(*) AS changes,
           count(*) FILTER (moved = 1) AS sole_changes,
           count(*) FILTER (was IS NULL OR becomes IS NULL) AS null_changes,
           count(*) FILTER (upper(trim(was, ' ')) = upper(trim(becomes, ' '))) AS cosmetic_changes
    FROM steps GROUP BY ALL"""

HISTORY_REPAIR_SQL = f"""
    WITH kept AS ({_DEDUPLICATED_VERSIONS}),
    openers AS (
        SELECT c_custkey, {ATTRIBUTES}, _start_ts,
               first(_end_ts) OVER (PARTITION BY c_custkey ORDER BY _start_ts DESC) AS final_end
        FROM kept
        QUALIFY ({ATTRIBUTES}) IS DISTINCT FROM
                lag(({ATTRIBUTES})) OVER (PARTITION BY c_custkey ORDER BY _start_ts))
    SELECT * EXCLUDE (final_end),
           lead(_start_ts, 1, final_end) OVER (PARTITION BY c_custkey ORDER BY _start_ts)
               AS _end_ts,
           _end_ts IS NULL AS is_current
    FROM openers"""

HISTORY_TAKEOVER_SQL = f"""
    WITH offers AS (
        FROM customer_extracts WHERE c_custkey IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY c_custkey ORDER BY extract_ts DESC, loaded_at DESC, {ATTRIBUTES}) = 1),
    judged AS (
        SELECT held.*, coalesce(is_current AND ({_ATTRIBUTES_DIFFER}), false) AS closes
        FROM customer_versions held LEFT JOIN offers offer USING (c_custkey))
    SELECT c_custkey, {ATTRIBUTES}, _start_ts AS valid_from,
           if(closes, TIMESTAMP '1995-04-01', _end_ts) AS valid_to,
           is_current AND NOT closes AS is_active
    FROM judged
    UNION ALL
    SELECT c_custkey, {ATTRIBUTES}, TIMESTAMP '1995-04-01', NULL, true
    FROM offers ANTI JOIN customer_versions USING (c_custkey)"""

HISTORY_REBUILD_SQL = """
    WITH periods AS (
        SELECT c_custkey, c_mktsegment, _start_ts, max(coalesce(_end_ts, 'infinity')) AS until
        FROM customer_versions
        WHERE c_custkey IS NOT NULL AND coalesce(_end_ts > _start_ts, true) GROUP BY ALL),
    marked AS (
        SELECT *, _start_ts > max(until) OVER (
            PARTITION BY c_custkey, c_mktsegment ORDER BY _start_ts
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS after_gap
        FROM periods),
    numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (
            PARTITION BY c_custkey, c_mktsegment ORDER BY _start_ts) AS island
        FROM marked)
    SELECT c_custkey, c_mktsegment, min(_start_ts) AS _start_ts,
           nullif(max(until), 'infinity') AS _end_ts, max(until) = 'infinity' AS is_current
    FROM numbered GROUP BY c_custkey, c_mktsegment, island"""

LATE_EXTRACT_MERGE_SQL = f"""
    WITH delivered AS (
        SELECT *, count(DISTINCT ({ATTRIBUTES})) OVER (PARTITION BY run, c_custkey, extract_ts) > 1
                      AS clashes
        FROM (SELECT *, (loaded_at >= '1994-09-15')::INT + (loaded_at >= '1994-12-02')::INT AS run
              FROM customer_extracts)),
    judged AS (
        SELECT *, CASE WHEN c_custkey IS NULL THEN 'null_key'
                       WHEN EXISTS (FROM delivered earlier
                                    WHERE earlier.c_custkey = own.c_custkey
                                      AND earlier.run < own.run
                                      AND earlier.extract_ts >= own.extract_ts
                                      AND NOT earlier.clashes) THEN 'superseded'
                       WHEN clashes THEN 'clash' END AS reason
        FROM delivered own),
    offers AS (
        SELECT *, row_number() OVER (PARTITION BY c_custkey ORDER BY extract_ts) AS step
        FROM (SELECT DISTINCT c_custkey, {ATTRIBUTES}, extract_ts
              FROM judged WHERE reason IS NULL)),
    candidates AS (
        SELECT {_COLUMNS}, 0 AS step FROM customer_versions
        UNION ALL SELECT c_custkey, {ATTRIBUTES}, extract_ts, NULL, true, step FROM offers),
    opened AS (
        SELECT offer.* FROM candidates offer ANTI JOIN candidates held
          ON held.c_custkey = offer.c_custkey AND held.step = offer.step - 1
         AND held.is_current AND {_ATTRIBUTES_MATCH}),
    ended AS (
        SELECT *, (SELECT min(extract_ts) FROM offers offer
                   WHERE offer.c_custkey = held.c_custkey AND offer.step > held.step
                     AND held.is_current AND NOT ({_ATTRIBUTES_MATCH})) AS closed_at
        FROM opened held)
    SELECT c_custkey, {ATTRIBUTES}, _start_ts, coalesce(closed_at, _end_ts) AS _end_ts,
           is_current AND closed_at IS NULL AS is_current, NULL::VARCHAR AS reason
    FROM ended
    UNION ALL
    SELECT c_custkey, {ATTRIBUTES}, extract_ts, NULL, NULL, reason
    FROM judged WHERE reason IS NOT NULL"""
