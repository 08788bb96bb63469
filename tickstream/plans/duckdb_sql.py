"""DuckDB statements of what the jobs compute, used as test oracles.

Each constant is one SQL query over the tables registered as views under
their own names (``feed_records``, ``socket_frames``, ``subscriptions``,
``watchlist``, ``quote_inserts``, ``stored_minute_rollup``,
``stored_hour_rollup``, ``stored_quotes``).  They parse the topic with
DuckDB's own JSON functions and share no code with the Spark jobs.  The
parameters of the jobs' defaults (``settings.REPLAY_AS_OF`` and so on) are
written out as literals.
"""

from __future__ import annotations

# Valid JSON-object records and their envelope fields.
_ENVELOPES = r"""
rec AS (
    SELECT kafka_partition, record_offset, try(decode(value)) AS j FROM feed_records
),
obj AS (
    SELECT kafka_partition, record_offset, j FROM rec
    WHERE j IS NOT NULL AND json_valid(j) AND json_type(j) = 'OBJECT'
),
env AS (
    SELECT kafka_partition, record_offset, j,
        CASE WHEN json_type(j, '$.tag') = 'VARCHAR' THEN json_extract_string(j, '$.tag') END AS tag,
        json_type(j, '$.data') = 'OBJECT' AS data_is_object,
        CASE WHEN json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.table') = 'VARCHAR'
             THEN json_extract_string(j, '$.data.table') END AS channel,
        CASE WHEN json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.action') = 'VARCHAR'
             THEN json_extract_string(j, '$.data.action') END AS action,
        CASE WHEN json_type(j, '$.data') = 'OBJECT' AND json_type(j, '$.data.data') = 'ARRAY'
             THEN CAST(json_array_length(j, '$.data.data') AS INTEGER) END AS n_elements
    FROM obj
)"""

# Elements of insert messages on channels other than instrument, typed per JSON type.
_ELEMENTS = _ENVELOPES + r""",
elems AS (
    SELECT tag, channel, unnest(json_extract(j, '$.data.data[*]')) AS e
    FROM env
    WHERE channel IS NOT NULL AND channel <> 'instrument' AND action = 'insert' AND n_elements > 0
),
typed AS (
    SELECT tag, channel,
        CASE WHEN json_type(e, '$.symbol') = 'VARCHAR' THEN json_extract_string(e, '$.symbol') END AS symbol,
        CASE WHEN json_type(e, '$.id') = 'BIGINT'
               OR (json_type(e, '$.id') = 'UBIGINT' AND CAST(json_extract_string(e, '$.id') AS HUGEINT) <= 9223372036854775807)
             THEN CAST(json_extract_string(e, '$.id') AS BIGINT) END AS id,
        CASE WHEN json_type(e, '$.side') = 'VARCHAR' THEN json_extract_string(e, '$.side') END AS side,
        CASE WHEN json_type(e, '$.size') = 'BIGINT'
               OR (json_type(e, '$.size') = 'UBIGINT' AND CAST(json_extract_string(e, '$.size') AS HUGEINT) <= 9223372036854775807)
             THEN CAST(json_extract_string(e, '$.size') AS BIGINT) END AS size,
        CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
             THEN CAST(json_extract_string(e, '$.price') AS DOUBLE) END AS price,
        CASE WHEN json_type(e, '$.timestamp') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(e, '$.timestamp'),
                                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})')
             THEN try_cast(json_extract_string(e, '$.timestamp') AS TIMESTAMPTZ) END AS "timestamp"
    FROM elems
    WHERE json_type(e) = 'OBJECT'
),
trades_src AS (
    SELECT * FROM typed WHERE size IS NOT NULL AND price IS NOT NULL
),
trades AS (
    SELECT symbol, id, side, size, price, "timestamp" FROM trades_src
)"""

EXTRACT_TRADES_SQL = f"WITH {_ELEMENTS} SELECT * FROM trades"

EXTRACT_TRUE_TRADES_SQL = (
    f"WITH {_ELEMENTS} SELECT symbol, id, side, size, price, \"timestamp\" FROM trades_src WHERE channel = 'trade'"
)

PARSE_ENVELOPES_SQL = (
    f"WITH {_ENVELOPES} SELECT kafka_partition, record_offset, tag, channel, action, n_elements FROM env"
)

INSERT_MESSAGES_SQL = (
    f"WITH {_ENVELOPES} SELECT kafka_partition, record_offset, tag, channel, n_elements FROM env "
    "WHERE channel IS NOT NULL AND channel <> 'instrument' AND action = 'insert'"
)

FEED_REJECTS_SQL = _ENVELOPES.join(["WITH ", r""",
recs AS (
    SELECT r.kafka_partition, r.record_offset,
        CASE WHEN f.value IS NULL THEN 'null_value'
             WHEN e.record_offset IS NULL THEN 'not_json'
             WHEN NOT e.data_is_object OR e.channel IS NULL OR e.action IS NULL THEN 'no_channel'
             WHEN e.channel = 'instrument' THEN 'instrument'
             WHEN e.action <> 'insert' THEN 'not_insert'
             WHEN coalesce(e.n_elements, 0) = 0 THEN 'no_elements' END AS reason,
        e.j
    FROM rec r
    JOIN feed_records f USING (kafka_partition, record_offset)
    LEFT JOIN env e USING (kafka_partition, record_offset)
),
el AS (
    SELECT kafka_partition, record_offset,
        unnest(json_extract(j, '$.data.data[*]')) AS e,
        unnest(range(CAST(json_array_length(j, '$.data.data') AS BIGINT))) AS element_index
    FROM recs WHERE reason IS NULL
),
el_reason AS (
    SELECT kafka_partition, record_offset, CAST(element_index AS INTEGER) AS element_index,
        CASE WHEN json_type(e) <> 'OBJECT' THEN 'no_size'
             WHEN NOT coalesce(json_type(e, '$.size') = 'BIGINT'
                       OR (json_type(e, '$.size') = 'UBIGINT'
                           AND CAST(json_extract_string(e, '$.size') AS HUGEINT) <= 9223372036854775807), FALSE)
                  THEN 'no_size'
             WHEN coalesce(json_type(e, '$.price'), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'no_price'
        END AS reason
    FROM el
)
SELECT kafka_partition, record_offset, CAST(NULL AS INTEGER) AS element_index, reason FROM recs WHERE reason IS NOT NULL
UNION ALL
SELECT kafka_partition, record_offset, element_index, reason FROM el_reason WHERE reason IS NOT NULL
"""])

FRAME_REJECTS_SQL = r"""
SELECT frame_id, tag, received_at,
    CASE WHEN frame IS NULL THEN 'null'
         WHEN trim(frame, ' ' || chr(9) || chr(10) || chr(13)) = '' THEN 'empty'
         ELSE 'not_json' END AS reason
FROM socket_frames
WHERE frame IS NULL OR NOT json_valid(frame) OR trim(frame, ' ' || chr(9) || chr(10) || chr(13)) = ''
"""

_SIDES = _ELEMENTS + r""",
sides AS (
    SELECT symbol, "timestamp" AS time, side, price FROM trades WHERE side IN ('Buy', 'Sell')
)"""

SPLIT_SIDES_SQL = f"WITH {_SIDES} SELECT * FROM sides"

PAIR_SIDES_SQL = f"""WITH {_SIDES}
SELECT coalesce(b.symbol, s.symbol) AS symbol, coalesce(b.time, s.time) AS time,
       b.price AS buy_price, s.price AS sell_price
FROM (SELECT * FROM sides WHERE side = 'Buy') b
FULL OUTER JOIN (SELECT * FROM sides WHERE side = 'Sell') s
  ON b.symbol = s.symbol AND b.time = s.time
"""

_QUOTES = _SIDES + r""",
quotes AS (
    SELECT symbol, time,
        max(CASE WHEN side = 'Buy' THEN price END) AS buy_price,
        max(CASE WHEN side = 'Sell' THEN price END) AS sell_price
    FROM sides WHERE symbol IS NOT NULL AND time IS NOT NULL
    GROUP BY symbol, time
)"""

QUOTES_SQL = f"WITH {_QUOTES} SELECT * FROM quotes"

LATEST_QUOTES_SQL = f"""WITH {_QUOTES}
SELECT symbol, time, buy_price, sell_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn FROM quotes
) WHERE rn = 1
"""

_DEFAULT_WATCHLIST = "(SELECT DISTINCT symbol FROM watchlist WHERE list_name = 'default')"

CURRENT_PRICE_SQL = f"""WITH {_QUOTES}
SELECT symbol, buy_price, sell_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn FROM quotes
    WHERE symbol IN {_DEFAULT_WATCHLIST}
) WHERE rn = 1
"""

CURRENT_PRICE_FILLED_SQL = f"""WITH {_QUOTES},
b AS (SELECT symbol, buy_price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn FROM quotes
        WHERE buy_price IS NOT NULL) WHERE rn = 1),
s AS (SELECT symbol, sell_price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn FROM quotes
        WHERE sell_price IS NOT NULL) WHERE rn = 1)
SELECT k.symbol, b.buy_price, s.sell_price
FROM (SELECT DISTINCT symbol FROM quotes) k
LEFT JOIN b USING (symbol) LEFT JOIN s USING (symbol)
"""


def _rollup(bucket: str, source: str = "trades") -> str:
    return f"""
    SELECT symbol, CAST(count(*) AS BIGINT) AS total_trades, sum(size * price) AS trades_volume,
           time_bucket(INTERVAL '{bucket}', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00') AS "timestamp"
    FROM {source}
    WHERE symbol IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY symbol, time_bucket(INTERVAL '{bucket}', "timestamp", TIMESTAMPTZ '1970-01-01 00:00:00+00')"""


_ROLLUPS = _ELEMENTS + f""",
minute_rollup AS ({_rollup('1 minute')}),
hour_rollup AS ({_rollup('1 hour')})"""

MINUTE_ROLLUP_SQL = f"WITH {_ROLLUPS} SELECT * FROM minute_rollup"
HOUR_ROLLUP_SQL = f"WITH {_ROLLUPS} SELECT * FROM hour_rollup"
ROLLUP_BY_DURATION_SQL = f"WITH {_ELEMENTS} {_rollup('5 minutes')}"
TRUE_TRADE_MINUTE_ROLLUP_SQL = (
    f"WITH {_ELEMENTS}, true_trades AS (SELECT * FROM trades_src WHERE channel = 'trade') "
    f"{_rollup('1 minute', 'true_trades')}"
)

# as_of = 2026-03-10 23:30:30 UTC: M = 23:30, H = 23:00.
_M = "TIMESTAMPTZ '2026-03-10 23:30:00+00'"
_H = "TIMESTAMPTZ '2026-03-10 23:00:00+00'"

TRADE_COUNT_SQL = f"""WITH {_ROLLUPS}
SELECT w.symbol, CAST(coalesce(sum(m.total_trades), 0) AS BIGINT) AS total_trades
FROM {_DEFAULT_WATCHLIST} w
LEFT JOIN minute_rollup m
  ON m.symbol = w.symbol AND m."timestamp" >= {_M} - INTERVAL 90 MINUTE AND m."timestamp" <= {_M} - INTERVAL 1 MINUTE
GROUP BY w.symbol
"""

TRADE_COUNT_ALL_SYMBOLS_SQL = f"""WITH {_ROLLUPS}
SELECT symbol, CAST(sum(CASE WHEN "timestamp" >= {_M} - INTERVAL 90 MINUTE
                              AND "timestamp" <= {_M} - INTERVAL 1 MINUTE THEN total_trades ELSE 0 END) AS BIGINT)
       AS total_trades
FROM minute_rollup GROUP BY symbol
"""

_VOLUME_SINCE = _ROLLUPS + f""",
since AS (
    SELECT symbol, sum(trades_volume) AS total_volume FROM minute_rollup
    WHERE "timestamp" > {_M} - INTERVAL 1 HOUR GROUP BY symbol
),
since_until AS (
    SELECT symbol, sum(trades_volume) AS total_volume FROM minute_rollup
    WHERE "timestamp" > {_M} - INTERVAL 1 HOUR AND "timestamp" <= {_M} GROUP BY symbol
)"""

SYMBOL_VOLUME_SINCE_SQL = f"WITH {_VOLUME_SINCE} SELECT * FROM since"

WATCHLIST_VOLUME_SQL = f"""WITH {_VOLUME_SINCE}
SELECT w.symbol, coalesce(s.total_volume, 0.0) AS total_volume
FROM {_DEFAULT_WATCHLIST} w LEFT JOIN since s USING (symbol)
"""


def _ranked(candidates: str, n: int) -> str:
    return f"""
    SELECT CAST(rank AS INTEGER) AS rank, 'top' || CAST(rank AS VARCHAR) AS label, symbol,
           round(total_volume, 2) AS total_volume
    FROM (
        SELECT symbol, total_volume,
               row_number() OVER (ORDER BY total_volume DESC, symbol ASC) AS rank
        FROM ({candidates})
    ) WHERE rank <= {n}"""


TOP_SYMBOLS_SQL = f"WITH {_VOLUME_SINCE} " + _ranked(
    f"SELECT w.symbol, coalesce(s.total_volume, 0.0) AS total_volume FROM {_DEFAULT_WATCHLIST} w "
    "LEFT JOIN since s USING (symbol)", 4
)
TOP_SYMBOLS_UNTIL_SQL = f"WITH {_VOLUME_SINCE} " + _ranked(
    f"SELECT w.symbol, coalesce(s.total_volume, 0.0) AS total_volume FROM {_DEFAULT_WATCHLIST} w "
    "LEFT JOIN since_until s USING (symbol)", 4
)
TOP_SYMBOLS_ALL_SQL = f"WITH {_VOLUME_SINCE} " + _ranked("SELECT symbol, total_volume FROM since", 10)


def _hours_before(h: str, n: int) -> str:
    return f'"timestamp" >= {h} - INTERVAL {n} HOUR AND "timestamp" < {h}'


HOURLY_TRADES_SQL = (
    f'WITH {_ROLLUPS} SELECT symbol, "timestamp" AS hour_start, total_trades FROM hour_rollup '
    f"WHERE {_hours_before(_H, 6)}"
)
HOURLY_TRADES_EXCLUDING_PREVIOUS_HOUR_SQL = (
    f'WITH {_ROLLUPS} SELECT symbol, "timestamp" AS hour_start, total_trades FROM hour_rollup '
    f"WHERE {_hours_before(_H + ' - INTERVAL 1 HOUR', 6)}"
)
HOURLY_VOLUME_SQL = (
    f'WITH {_ROLLUPS} SELECT symbol, "timestamp" AS hour_start, trades_volume FROM hour_rollup '
    f"WHERE {_hours_before(_H, 6)}"
)
VOLUME_BY_SYMBOL_SQL = (
    f"WITH {_ROLLUPS} SELECT symbol, sum(trades_volume) AS trades_volume FROM hour_rollup "
    f"WHERE {_hours_before(_H, 6)} GROUP BY symbol"
)
HOURLY_TOTALS_SQL = (
    f'WITH {_ROLLUPS} SELECT "timestamp" AS hour_start, CAST(sum(total_trades) AS BIGINT) AS total_trades, '
    f"sum(trades_volume) AS trades_volume FROM hour_rollup WHERE {_hours_before(_H, 12)} GROUP BY \"timestamp\""
)

ROLLUP_CONSISTENCY_CHECK_SQL = f"""WITH {_ROLLUPS},
mh AS (
    SELECT symbol, date_trunc('hour', "timestamp") AS hour_start,
           CAST(sum(total_trades) AS BIGINT) AS minute_trades, sum(trades_volume) AS minute_volume
    FROM minute_rollup GROUP BY ALL
),
j AS (
    SELECT coalesce(mh.symbol, h.symbol) AS symbol, coalesce(mh.hour_start, h."timestamp") AS hour_start,
           coalesce(mh.minute_trades, 0) AS minute_trades, coalesce(h.total_trades, 0) AS hour_trades,
           coalesce(mh.minute_volume, 0.0) AS minute_volume, coalesce(h.trades_volume, 0.0) AS hour_volume
    FROM mh FULL OUTER JOIN hour_rollup h ON mh.symbol = h.symbol AND mh.hour_start = h."timestamp"
)
SELECT *, minute_trades = hour_trades
          AND abs(minute_volume - hour_volume) <= 1e-9 * greatest(abs(minute_volume), abs(hour_volume)) AS consistent
FROM j
"""

REPORT_CONSISTENCY_CHECK_SQL = f"""WITH {_ROLLUPS},
totals AS (
    SELECT "timestamp" AS hour_start, CAST(sum(total_trades) AS BIGINT) AS total_trades,
           sum(trades_volume) AS trades_volume
    FROM hour_rollup WHERE {_hours_before(_H, 6)} GROUP BY "timestamp"
),
per AS (
    SELECT "timestamp" AS hour_start, CAST(sum(total_trades) AS BIGINT) AS report_trades,
           sum(trades_volume) AS report_volume
    FROM hour_rollup WHERE {_hours_before(_H, 6)} GROUP BY "timestamp"
)
SELECT t.hour_start, coalesce(p.report_trades, 0) AS report_trades, t.total_trades,
       coalesce(p.report_volume, 0.0) AS report_volume, t.trades_volume,
       coalesce(p.report_trades, 0) = t.total_trades
       AND abs(coalesce(p.report_volume, 0.0) - t.trades_volume)
           <= 1e-9 * greatest(abs(coalesce(p.report_volume, 0.0)), abs(t.trades_volume)) AS consistent
FROM totals t LEFT JOIN per p USING (hour_start)
"""

SUBSCRIPTION_LIST_SQL = r"""
SELECT tag, arg_pos,
    CASE WHEN strpos(arg, ':') > 0 THEN substr(arg, 1, strpos(arg, ':') - 1) ELSE arg END AS channel,
    CASE WHEN strpos(arg, ':') = 0 THEN NULL
         WHEN arg = 'instrument:CONTRACTS' THEN NULL
         ELSE substr(arg, strpos(arg, ':') + 1) END AS symbol
FROM subscriptions
"""

SUBSCRIBED_TRADES_SQL = f"""WITH {_ELEMENTS},
subs AS ({SUBSCRIPTION_LIST_SQL})
SELECT t.tag, t.channel, t.symbol, t.id, t.side, t.size, t.price, t."timestamp"
FROM trades_src t
WHERE EXISTS (
    SELECT 1 FROM subs s
    WHERE s.tag = t.tag AND s.channel = t.channel AND (s.symbol IS NULL OR s.symbol = t.symbol)
)
"""

_STORED_MINUTE = (
    "SELECT symbol, CAST(total_trades AS BIGINT) AS total_trades, trades_volume, \"timestamp\" "
    "FROM stored_minute_rollup"
)
_STORED_HOUR = (
    "SELECT symbol, CAST(total_trades AS BIGINT) AS total_trades, trades_volume, \"timestamp\" "
    "FROM stored_hour_rollup"
)

UPSERT_MINUTE_ROLLUP_SQL = f"""WITH {_ROLLUPS}
SELECT * FROM minute_rollup
UNION ALL
SELECT * FROM ({_STORED_MINUTE}) s
WHERE NOT EXISTS (SELECT 1 FROM minute_rollup m WHERE m.symbol = s.symbol AND m."timestamp" = s."timestamp")
"""

UPSERT_HOUR_ROLLUP_SQL = f"""WITH {_ROLLUPS}
SELECT * FROM hour_rollup
UNION ALL
SELECT * FROM ({_STORED_HOUR}) s
WHERE NOT EXISTS (SELECT 1 FROM hour_rollup h WHERE h.symbol = s.symbol AND h."timestamp" = s."timestamp")
"""

_STORED_QUOTES = (
    "SELECT symbol, time, CAST(buy_price AS DOUBLE) AS buy_price, CAST(sell_price AS DOUBLE) AS sell_price "
    "FROM stored_quotes"
)

UPSERT_QUOTES_SQL = f"""WITH {_QUOTES}
SELECT symbol, time, max(buy_price) AS buy_price, max(sell_price) AS sell_price
FROM (SELECT * FROM quotes UNION ALL {_STORED_QUOTES})
GROUP BY symbol, time
"""

_SEED = r"""
seed AS (
    SELECT symbol,
        CASE WHEN regexp_full_match(time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{3})?')
             THEN try_cast(time || '+00' AS TIMESTAMPTZ) END AS time,
        buy_price, sell_price
    FROM quote_inserts
),
seeded AS (
    SELECT symbol, time, max(buy_price) AS buy_price, max(sell_price) AS sell_price
    FROM (SELECT * FROM seed WHERE time IS NOT NULL
          UNION ALL
          SELECT symbol, time, CAST(buy_price AS DOUBLE), CAST(sell_price AS DOUBLE) FROM stored_quotes)
    GROUP BY symbol, time
)"""

LOAD_SEED_QUOTES_SQL = f"WITH {_SEED} SELECT * FROM seeded"

SEEDED_CURRENT_PRICE_SQL = f"""WITH {_SEED}
SELECT symbol, buy_price, sell_price FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY time DESC) AS rn FROM seeded
    WHERE symbol IN {_DEFAULT_WATCHLIST}
) WHERE rn = 1
"""

PREVIEW_ROLLUP_SQL = f'{_STORED_MINUTE} ORDER BY symbol, "timestamp" LIMIT 15'

SCAN_SYMBOL_RANGE_SQL = (
    f"{_STORED_MINUTE} WHERE symbol = 'XBTUSD' "
    "AND \"timestamp\" >= TIMESTAMPTZ '2026-03-08 23:00:00+00' AND \"timestamp\" <= TIMESTAMPTZ '2026-03-09 00:10:00+00'"
)

SCAN_TIME_RANGE_SQL = (
    f"{_STORED_HOUR} WHERE \"timestamp\" >= TIMESTAMPTZ '2026-03-08 20:00:00+00' "
    "AND \"timestamp\" < TIMESTAMPTZ '2026-03-09 00:00:00+00'"
)

STORED_TABLES_SQL = f"""WITH {_QUOTES},
minute_rollup AS ({_rollup('1 minute')}),
hour_rollup AS ({_rollup('1 hour')})
SELECT 'ad_hoc_data' AS target, symbol, "timestamp", total_trades, trades_volume,
       CAST(NULL AS DOUBLE) AS buy_price, CAST(NULL AS DOUBLE) AS sell_price FROM minute_rollup
UNION ALL
SELECT 'precomputed_data', symbol, "timestamp", total_trades, trades_volume, NULL, NULL FROM hour_rollup
UNION ALL
SELECT 'currency_price_data', symbol, time, CAST(NULL AS BIGINT), CAST(NULL AS DOUBLE), buy_price, sell_price
FROM quotes
"""

# The stored tables after the topic is merged into them, then the service's questions over them.
_SERVED = _ROLLUPS + f""",
served_minute AS (
    SELECT * FROM minute_rollup
    UNION ALL
    SELECT * FROM ({_STORED_MINUTE}) s
    WHERE NOT EXISTS (SELECT 1 FROM minute_rollup m WHERE m.symbol = s.symbol AND m."timestamp" = s."timestamp")
),
served_hour AS (
    SELECT * FROM hour_rollup
    UNION ALL
    SELECT * FROM ({_STORED_HOUR}) s
    WHERE NOT EXISTS (SELECT 1 FROM hour_rollup h WHERE h.symbol = s.symbol AND h."timestamp" = s."timestamp")
)"""

SERVED_HOURLY_TOTALS_SQL = (
    f'WITH {_SERVED} SELECT "timestamp" AS hour_start, CAST(sum(total_trades) AS BIGINT) AS total_trades, '
    f"sum(trades_volume) AS trades_volume FROM served_hour WHERE {_hours_before(_H, 12)} GROUP BY \"timestamp\""
)

SERVED_TRADE_COUNT_SQL = f"""WITH {_SERVED}
SELECT w.symbol, CAST(coalesce(sum(m.total_trades), 0) AS BIGINT) AS total_trades
FROM {_DEFAULT_WATCHLIST} w
LEFT JOIN served_minute m
  ON m.symbol = w.symbol AND m."timestamp" >= {_M} - INTERVAL 90 MINUTE AND m."timestamp" <= {_M} - INTERVAL 1 MINUTE
GROUP BY w.symbol
"""

SERVED_TOP_SYMBOLS_SQL = f"WITH {_SERVED}, served_since AS (" + f"""
    SELECT symbol, sum(trades_volume) AS total_volume FROM served_minute
    WHERE "timestamp" > {_M} - INTERVAL 1 HOUR GROUP BY symbol)""" + _ranked(
    f"SELECT w.symbol, coalesce(s.total_volume, 0.0) AS total_volume FROM {_DEFAULT_WATCHLIST} w "
    "LEFT JOIN served_since s USING (symbol)", 4
)

# Valid frames of all connections, published as topic records.
_PUBLISHED = r"""
feed_records AS (
    SELECT 0 AS kafka_partition, frame_id AS record_offset,
        encode('{"tag":' || CAST(to_json(tag) AS VARCHAR) || ',"data":' || frame || '}') AS value
    FROM socket_frames WHERE json_valid(frame)
),"""

MERGE_CONNECTIONS_SQL = f"""WITH {_PUBLISHED} {_ELEMENTS}
SELECT tag, symbol, id, side, size, price, "timestamp" FROM trades_src"""

FRAMES_TO_ROLLUP_SQL = f"""WITH {_PUBLISHED} {_ROLLUPS}
SELECT 'ad_hoc_data' AS target, symbol, total_trades, trades_volume, "timestamp" FROM minute_rollup
UNION ALL
SELECT 'precomputed_data', symbol, total_trades, trades_volume, "timestamp" FROM hour_rollup"""
