"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a self-contained query over the exports registered as views under
their table names (``meter_days``, ``meter_days_holdout``, ``meter_day_feed``,
``feature_levels``). The tests run them with DuckDB and compare with the Spark jobs.
"""

from __future__ import annotations


def _typed(table: str, before: str = "", after: str = "", keep_nan: bool = False) -> str:
    """Typed valid rows of an export: day parsed, NaN loads as null, hourly groups as arrays."""
    cell = "x" if keep_nan else "CASE WHEN isnan(x) THEN NULL ELSE x END"
    curves = ",\n        ".join(
        f"list_transform(list_value(*COLUMNS('^{fam}[0-9]+$')), lambda x: {cell}) AS {fam}"
        for fam in ("mload", "wload", "dload", "load")
    )
    return f"""
    SELECT
        {before}
        mp_id,
        CAST(try_strptime(t, '%Y/%m/%d') AS DATE) AS day,
        area_no, holiday, electro_type,
        windspeed, lapserate, airpressure, humidity, precipitationraninfall,
        {curves}
        {after}
    FROM (
        SELECT *, regexp_replace(regexp_replace(stat_cycle, '^\\s+|\\s+$', '', 'g'), ' 0:00$', '') AS t
        FROM {table}
    )
    WHERE regexp_matches(t, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$')
      AND try_strptime(t, '%Y/%m/%d') IS NOT NULL
    """


TYPED_METER_DAYS = _typed("meter_days")
TYPED_METER_DAYS_HOLDOUT = _typed("meter_days_holdout")

_ALL_ZERO = "list_bool_and(list_transform(mload || wload || dload || load, lambda x: coalesce(x = 0, false)))"

# Rows the repair reads: valid, all-zero rows removed, exact repeats removed, numbered.
_REPAIR_INPUT = f"""
    rin AS (
        SELECT row_number() OVER () AS rid, *
        FROM (SELECT DISTINCT * FROM ({TYPED_METER_DAYS}) WHERE NOT {_ALL_ZERO})
    )"""

# Timeline cells: first non-null of load(t), mload(t+31), wload(t+7), dload(t+1); ties → smallest.
_TIMELINE = """
    readings AS (
        SELECT mp_id, day AS rday, 1 AS pr, load AS c FROM rin
        UNION ALL SELECT mp_id, day - 31, 2, mload FROM rin
        UNION ALL SELECT mp_id, day - 7, 3, wload FROM rin
        UNION ALL SELECT mp_id, day - 1, 4, dload FROM rin
    ),
    rcells AS (
        SELECT mp_id, rday, pr, generate_subscripts(c, 1) - 1 AS h, unnest(c) AS v FROM readings
    ),
    tdays AS (SELECT DISTINCT mp_id, rday AS day FROM readings),
    tcells AS (
        SELECT mp_id, rday AS day, h, min({'pr': pr, 'v': v}).v AS v, min(pr) AS pr
        FROM rcells WHERE v IS NOT NULL GROUP BY ALL
    )"""

REPAIRED_CURVES = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
per_hour AS (
    SELECT x.rid, x.mp_id, x.day, x.h,
           coalesce(x.dl, p.v) AS dl, coalesce(x.ld, c.v) AS ld, n.v AS tl
    FROM (
        SELECT rid, mp_id, day, generate_subscripts(load, 1) - 1 AS h, unnest(dload) AS dl, unnest(load) AS ld
        FROM rin
    ) x
    LEFT JOIN tcells p ON p.mp_id = x.mp_id AND p.day = x.day - 1 AND p.h = x.h
    LEFT JOIN tcells c ON c.mp_id = x.mp_id AND c.day = x.day AND c.h = x.h
    LEFT JOIN tcells n ON n.mp_id = x.mp_id AND n.day = x.day + 1 AND n.h = x.h
),
per_row AS (
    SELECT rid, mp_id, day,
           list(dl ORDER BY h) AS dload, list(ld ORDER BY h) AS load, list(tl ORDER BY h) AS tload,
           bool_and(dl IS NOT NULL AND ld IS NOT NULL AND tl IS NOT NULL) AS ok
    FROM per_hour GROUP BY rid, mp_id, day
)
SELECT DISTINCT mp_id, day, dload, load, tload FROM per_row WHERE ok
"""

DAILY_TIMELINE = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
grid AS (SELECT d.mp_id, d.day, h FROM tdays d, range(24) r(h))
SELECT g.mp_id, g.day,
       {", ".join(f"max(CASE WHEN g.h = {h} THEN t.v END) AS load{h}" for h in range(24))},
       CAST(count(t.v) AS INTEGER) AS known_hours
FROM grid g LEFT JOIN tcells t ON t.mp_id = g.mp_id AND t.day = g.day AND t.h = g.h
GROUP BY g.mp_id, g.day
"""

_FENCED_NAMES = ["windspeed", "lapserate", "airpressure", "humidity"] + [
    f"{fam}{h}" for fam in ("mload", "wload", "dload", "load") for h in range(24)
]

IQR_FENCES = f"""
WITH cells AS (
    SELECT unnest(list_value(windspeed, lapserate, airpressure, humidity) || mload || wload || dload || load) AS value,
           unnest(range(100)) AS position
    FROM ({TYPED_METER_DAYS})
),
q AS (
    SELECT position, count(value) AS non_null,
           quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
    FROM cells GROUP BY position
)
SELECT ({"[" + ", ".join(f"'{n}'" for n in _FENCED_NAMES) + "]"})[position + 1] AS column_name,
       CAST(position AS INTEGER) AS position, non_null, p25, p75,
       p25 - 1.5 * (p75 - p25) AS lower, p75 + 3 * (p75 - p25) AS upper
FROM q
"""

_DAY_TEXT = "regexp_replace(regexp_replace(stat_cycle, '^\\s+|\\s+$', '', 'g'), ' 0:00$', '')"

PARSE_STAT_CYCLE = f"""
WITH texts AS (
    SELECT stat_cycle FROM meter_days UNION ALL SELECT stat_cycle FROM meter_days_holdout
),
counted AS (SELECT stat_cycle, count(*) AS rows FROM texts GROUP BY stat_cycle)
SELECT stat_cycle,
       CASE WHEN regexp_matches({_DAY_TEXT}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$')
            THEN CAST(try_strptime({_DAY_TEXT}, '%Y/%m/%d') AS DATE) END AS day,
       rows
FROM counted
"""

METER_DAY_KEYS = f"""
SELECT CAST(mp_id AS VARCHAR) || ',' || strftime(day, '%Y-%m-%d') AS meter_day_key, count(*) AS rows
FROM ({TYPED_METER_DAYS}) GROUP BY 1
"""

BUSIEST_METERS = """
WITH per_meter AS (
    SELECT mp_id, count(*) AS rows, count(DISTINCT stat_cycle) AS days FROM meter_days GROUP BY mp_id
),
total AS (SELECT count(*) AS n FROM meter_days)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, mp_id) AS INTEGER) AS rank,
       mp_id, rows, rows / n AS share, days
FROM per_meter, total
QUALIFY rank <= 10
"""

WEATHER_STATS = f"""
WITH cells AS (
    SELECT unnest(['windspeed', 'lapserate', 'airpressure', 'humidity', 'precipitationraninfall']) AS column_name,
           unnest([windspeed, lapserate, airpressure, humidity, precipitationraninfall]) AS value
    FROM ({TYPED_METER_DAYS})
)
SELECT column_name, count(value) AS non_null, count(*) - count(value) AS nulls,
       min(value) AS min, max(value) AS max, avg(value) AS mean, stddev_pop(value) AS stddev_pop
FROM cells GROUP BY column_name
"""

ALL_ZERO_DAYS = f"""
SELECT mp_id, day, count(*) AS rows FROM ({TYPED_METER_DAYS}) WHERE {_ALL_ZERO} GROUP BY mp_id, day
"""

DUPLICATE_ROWS = """
SELECT struct_extract(g, 'mp_id') AS mp_id, struct_extract(g, 'stat_cycle') AS stat_cycle, copies
FROM (SELECT r AS g, count(*) AS copies FROM meter_days r GROUP BY r HAVING count(*) > 1)
"""

CALENDAR_COLUMNS = f"""
SELECT DISTINCT day,
       CAST(epoch(day) AS DOUBLE) AS epoch_seconds,
       strftime(day - INTERVAL 1 MONTH, '%Y/%-m/%-d') AS prev_month,
       strftime(day + INTERVAL 1 MONTH, '%Y/%-m/%-d') AS next_month,
       strftime(day - 7, '%Y/%m/%d') AS prev_week,
       strftime(day + 7, '%Y/%m/%d') AS next_week,
       strftime(day - 1, '%Y/%m/%d') AS prev_day,
       strftime(day + 1, '%Y/%m/%d') AS next_day
FROM ({TYPED_METER_DAYS})
"""

UNSEEN_CATEGORY_ROWS = f"""
WITH cells AS (
    SELECT mp_id, unnest(['area_no', 'holiday', 'electro_type']) AS column_name,
           unnest([area_no, holiday, electro_type]) AS value
    FROM ({TYPED_METER_DAYS_HOLDOUT})
)
SELECT column_name, value, count(*) AS rows, count(DISTINCT mp_id) AS meters
FROM cells c
WHERE value IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM feature_levels f WHERE f.source_column = c.column_name AND f.level = c.value)
GROUP BY column_name, value
"""

PERSISTENCE_HOURLY_METRICS = f"""
WITH rc AS ({REPAIRED_CURVES}),
cells AS (SELECT generate_subscripts(load, 1) - 1 AS h, unnest(load) AS l, unnest(tload) AS t FROM rc)
SELECT CAST(h AS INTEGER) AS hour, count(*) AS rows, sqrt(avg((t - l) * (t - l))) AS rmse, avg(abs(t - l)) AS mae
FROM cells GROUP BY h
"""

METER_FORECASTABILITY = f"""
WITH rc AS ({REPAIRED_CURVES}),
cells AS (SELECT mp_id, unnest(load) AS l, unnest(tload) AS t FROM rc),
rows_per AS (SELECT mp_id, count(*) AS rows FROM rc GROUP BY mp_id),
per AS (SELECT mp_id, avg(abs(t - l)) AS mae, avg(t) AS mean_load FROM cells GROUP BY mp_id)
SELECT mp_id, rows, mae, mean_load, CASE WHEN mean_load <> 0 THEN mae / mean_load END AS relative_mae
FROM per JOIN rows_per USING (mp_id)
"""

# ---------------------------------------------------------------- timeline jobs

_ROW_HOURS = """
    x AS (SELECT rid, mp_id, day, h, dload[h + 1] AS dl, load[h + 1] AS ld FROM rin, range(24) r(h))"""


def _per_hour_columns(prefix: str, value: str) -> str:
    return ", ".join(f"max(CASE WHEN x.h = {h} THEN {value} END) AS {prefix}{h}" for h in range(24))


NEXT_DAY_LABELS = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
{_ROW_HOURS}
SELECT x.mp_id, x.day, {_per_hour_columns("tload", "n.v")}
FROM x LEFT JOIN tcells n ON n.mp_id = x.mp_id AND n.day = x.day + 1 AND n.h = x.h
GROUP BY x.rid, x.mp_id, x.day
"""

FILL_PREVIOUS_DAY = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
{_ROW_HOURS}
SELECT x.mp_id, x.day, {_per_hour_columns("dload", "coalesce(x.dl, p.v)")}
FROM x LEFT JOIN tcells p ON p.mp_id = x.mp_id AND p.day = x.day - 1 AND p.h = x.h
GROUP BY x.rid, x.mp_id, x.day
"""

FILL_CURRENT_DAY = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
{_ROW_HOURS}
SELECT x.mp_id, x.day, {_per_hour_columns("load", "coalesce(x.ld, c.v)")}
FROM x LEFT JOIN tcells c ON c.mp_id = x.mp_id AND c.day = x.day AND c.h = x.h
GROUP BY x.rid, x.mp_id, x.day
"""

REBASE_LAGS = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE}
SELECT mp_id, rday AS reading_day,
       CASE pr WHEN 1 THEN 'load' WHEN 2 THEN 'mload' WHEN 3 THEN 'wload' ELSE 'dload' END AS source,
       CAST(pr AS INTEGER) AS priority, CAST(h AS INTEGER) AS hour, v AS value
FROM rcells WHERE v IS NOT NULL
"""

REPAIR_SOURCE_COUNTS = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
grid AS (SELECT d.mp_id, d.day, h FROM tdays d, range(24) r(h))
SELECT CASE t.pr WHEN 1 THEN 'load' WHEN 2 THEN 'mload' WHEN 3 THEN 'wload' WHEN 4 THEN 'dload' ELSE 'none' END AS source,
       count(*) AS cells
FROM grid g LEFT JOIN tcells t ON t.mp_id = g.mp_id AND t.day = g.day AND t.h = g.h
GROUP BY 1
"""

MONTHLY_ENERGY = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
grid AS (SELECT d.mp_id, d.day, CAST(date_trunc('month', d.day) AS DATE) AS month, h FROM tdays d, range(24) r(h))
SELECT g.mp_id, g.month, sum(t.v) AS energy, count(t.v) AS hours_known,
       CAST(24 * day(last_day(g.month)) AS BIGINT) AS hours_in_month
FROM grid g LEFT JOIN tcells t ON t.mp_id = g.mp_id AND t.day = g.day AND t.h = g.h
GROUP BY g.mp_id, g.month
"""

METER_PEAK_HOUR = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
hourly AS (SELECT mp_id, h, avg(v) AS mean FROM tcells GROUP BY mp_id, h),
peak AS (
    SELECT mp_id, max(mean) AS peak_mean, min(mean) AS base_mean FROM hourly GROUP BY mp_id
),
peak_hour AS (
    SELECT mp_id, min(h) AS peak_hour FROM hourly JOIN peak USING (mp_id) WHERE mean = peak_mean GROUP BY mp_id
),
full_days AS (SELECT mp_id, count(*) AS days FROM (SELECT mp_id, day FROM tcells GROUP BY mp_id, day HAVING count(*) = 24) GROUP BY mp_id)
SELECT p.mp_id, CAST(ph.peak_hour AS INTEGER) AS peak_hour, p.peak_mean, p.base_mean, coalesce(f.days, 0) AS days
FROM peak p JOIN peak_hour ph USING (mp_id) LEFT JOIN full_days f USING (mp_id)
"""

METER_COVERAGE = f"""
WITH {_REPAIR_INPUT},
{_TIMELINE},
typed AS ({TYPED_METER_DAYS}),
span AS (
    SELECT mp_id, min(day) AS first_day, max(day) AS last_day, count(*) AS rows, count(DISTINCT day) AS days
    FROM typed GROUP BY mp_id
),
full_days AS (SELECT mp_id, day FROM tcells GROUP BY mp_id, day HAVING count(*) = 24),
rebuilt AS (
    SELECT f.mp_id, count(*) AS rebuilt_days
    FROM full_days f JOIN span s ON s.mp_id = f.mp_id AND f.day BETWEEN s.first_day AND s.last_day
    WHERE NOT EXISTS (SELECT 1 FROM typed t WHERE t.mp_id = f.mp_id AND t.day = f.day)
    GROUP BY f.mp_id
)
SELECT s.mp_id, s.first_day, s.last_day, s.rows, s.days,
       CAST(s.last_day - s.first_day + 1 - s.days AS BIGINT) AS missing_days, coalesce(r.rebuilt_days, 0) AS rebuilt_days
FROM span s LEFT JOIN rebuilt r USING (mp_id)
"""

# ---------------------------------------------------------------- one-pass fences

_FENCES_CTE = f"""
    fences AS (
        SELECT position, p25 - 1.5 * (p75 - p25) AS lower, p75 + 3 * (p75 - p25) AS upper FROM (
            SELECT position, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
            FROM (
                SELECT unnest(list_value(windspeed, lapserate, airpressure, humidity) || mload || wload || dload || load) AS value,
                       unnest(range(100)) AS position
                FROM ({TYPED_METER_DAYS})
            ) GROUP BY position
        )
    )"""

IQR_FILTER_ONE_PASS = f"""
WITH {_FENCES_CTE},
rows_ AS (SELECT row_number() OVER () AS rid, * FROM ({TYPED_METER_DAYS})),
cells AS (
    SELECT rid, unnest(list_value(windspeed, lapserate, airpressure, humidity) || mload || wload || dload || load) AS value,
           unnest(range(100)) AS position
    FROM rows_
),
bad AS (
    SELECT DISTINCT c.rid FROM cells c JOIN fences f USING (position)
    WHERE c.value IS NOT NULL AND f.lower IS NOT NULL AND (c.value < f.lower OR c.value > f.upper)
)
SELECT mp_id, day, area_no, holiday, electro_type, windspeed, lapserate, airpressure, humidity, precipitationraninfall,
       mload, wload, dload, load
FROM rows_ WHERE rid NOT IN (SELECT rid FROM bad)
"""

INVALID_READING_COUNTS = f"""
WITH {_FENCES_CTE},
raw AS ({_typed("meter_days", keep_nan=True)}),
cells AS (
    SELECT unnest(['mload', 'wload', 'dload', 'load']) AS family, unnest([0, 1, 2, 3]) AS fi, unnest([mload, wload, dload, load]) AS c
    FROM raw
),
hours AS (SELECT family, fi, generate_subscripts(c, 1) - 1 AS hour, unnest(c) AS v FROM cells)
SELECT family, CAST(hour AS INTEGER) AS hour, count(*) AS cells,
       count(*) FILTER (WHERE v IS NULL OR isnan(v)) AS nulls,
       count(*) FILTER (WHERE isnan(v)) AS nans,
       count(*) FILTER (WHERE NOT isnan(v) AND v < 0) AS negatives,
       count(*) FILTER (WHERE NOT isnan(v) AND v = 0) AS zeros,
       count(*) FILTER (WHERE NOT isnan(v) AND v > f.upper) AS above_fence,
       count(*) FILTER (WHERE NOT isnan(v) AND v < f.lower) AS below_fence
FROM hours h LEFT JOIN fences f ON f.position = 4 + h.fi * 24 + h.hour
GROUP BY family, hour
"""

# ---------------------------------------------------------------- the delivery feed, stated over the whole table

_FEED_TYPED = _typed(
    "(SELECT * FROM meter_day_feed QUALIFY row_number() OVER (PARTITION BY delivery_id) = 1)",
    before="delivery_id, received_at,",
    after=", source_file",
)

FEED_INGEST = f"""
SELECT delivery_id, received_at, mp_id, day, area_no, holiday, electro_type, windspeed, lapserate, airpressure,
       humidity, precipitationraninfall, mload, wload, dload, load, source_file
FROM ({_FEED_TYPED})
"""

_FEED_LATEST = f"""
    SELECT mp_id, day,
           arg_max({{'delivery_id': delivery_id, 'received_at': received_at, 'area_no': area_no, 'holiday': holiday,
                    'electro_type': electro_type, 'windspeed': windspeed, 'lapserate': lapserate,
                    'airpressure': airpressure, 'humidity': humidity, 'precipitationraninfall': precipitationraninfall,
                    'mload': mload, 'wload': wload, 'dload': dload, 'load': load}},
                   {{'r': received_at, 'd': delivery_id}}) AS v
    FROM ({_FEED_TYPED}) GROUP BY mp_id, day
"""

FEED_LATEST_VERSION = f"""
SELECT mp_id, day, v.delivery_id, v.received_at, v.area_no, v.holiday, v.electro_type, v.windspeed, v.lapserate,
       v.airpressure, v.humidity, v.precipitationraninfall, v.mload, v.wload, v.dload, v.load
FROM ({_FEED_LATEST})
"""

FEED_LATENESS_BY_DAY = f"""
SELECT day, count(DISTINCT delivery_id) AS deliveries, count(DISTINCT mp_id) AS meters,
       count(DISTINCT delivery_id) FILTER (WHERE received_at > CAST(day + 2 AS TIMESTAMP)) AS late_deliveries,
       max(epoch(received_at - CAST(day + 1 AS TIMESTAMP)) / 3600.0) AS max_delay_hours
FROM ({_FEED_TYPED}) GROUP BY day
"""

FEED_CORRECTIONS = f"""
WITH f AS ({_FEED_TYPED}),
versions AS (
    SELECT mp_id, day, count(*) AS versions FROM (
        SELECT DISTINCT mp_id, day, area_no, holiday, electro_type, windspeed, lapserate, airpressure, humidity,
               precipitationraninfall, mload, wload, dload, load FROM f
    ) GROUP BY mp_id, day
)
SELECT v.mp_id, v.day, v.versions, count(DISTINCT f.delivery_id) AS deliveries,
       min(f.received_at) AS first_received, max(f.received_at) AS last_received
FROM versions v JOIN f USING (mp_id, day)
WHERE v.versions > 1
GROUP BY v.mp_id, v.day, v.versions
"""

FEED_VS_EXPORT_CHECK = f"""
WITH l AS (SELECT DISTINCT * FROM ({TYPED_METER_DAYS_HOLDOUT})),
multi AS (SELECT mp_id, day FROM l GROUP BY mp_id, day HAVING count(*) > 1),
ls AS (SELECT * FROM l WHERE (mp_id, day) NOT IN (SELECT (mp_id, day) FROM multi)),
r AS (
    SELECT mp_id, day, v.windspeed, v.lapserate, v.airpressure, v.humidity, v.precipitationraninfall,
           v.mload, v.wload, v.dload, v.load
    FROM ({_FEED_LATEST}) WHERE (mp_id, day) NOT IN (SELECT (mp_id, day) FROM multi)
),
both_ AS (
    SELECT coalesce(ls.mp_id, r.mp_id) AS mp_id, coalesce(ls.day, r.day) AS day,
           ls.mp_id IS NOT NULL AS in_l, r.mp_id IS NOT NULL AS in_r,
           list_value(ls.windspeed, ls.lapserate, ls.airpressure, ls.humidity, ls.precipitationraninfall)
               || ls.mload || ls.wload || ls.dload || ls.load AS lc,
           list_value(r.windspeed, r.lapserate, r.airpressure, r.humidity, r.precipitationraninfall)
               || r.mload || r.wload || r.dload || r.load AS rc
    FROM ls FULL OUTER JOIN r ON ls.mp_id = r.mp_id AND ls.day = r.day
)
SELECT mp_id, day,
       CASE WHEN in_l AND in_r THEN 'both' WHEN in_l THEN 'export_only' ELSE 'feed_only' END AS status,
       CASE WHEN in_l AND in_r THEN CAST(list_sum(list_transform(range(101), lambda i: CASE WHEN lc[i + 1] IS NOT DISTINCT FROM rc[i + 1] THEN 0 ELSE 1 END)) AS INTEGER) END AS differing_cells
FROM both_
"""

# ---------------------------------------------------------------- sequential fences and what is built on them


def _fenced_value(name: str) -> str:
    for fam in ("mload", "wload", "dload", "load"):
        if name.startswith(fam) and name[len(fam):].isdigit():
            return f"{fam}[{int(name[len(fam):]) + 1}]"
    return name


def _sequential(typed_sql: str) -> str:
    """CTEs s0..s100 (survivors before each column) and f0..f99 (each column's fences)."""
    parts = [f"s0 AS MATERIALIZED (SELECT * FROM ({typed_sql}))"]
    for i, name in enumerate(_FENCED_NAMES):
        v = _fenced_value(name)
        parts.append(
            f"f{i} AS MATERIALIZED (SELECT {i} AS position, '{name}' AS column_name, count(*) AS rows_in, "
            f"count({v}) AS non_null, quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.75) AS p75 FROM s{i})"
        )
        parts.append(
            f"s{i + 1} AS MATERIALIZED (SELECT s{i}.* FROM s{i}, f{i} WHERE s{i}.{v} IS NULL OR f{i}.p25 IS NULL "
            f"OR s{i}.{v} BETWEEN f{i}.p25 - 1.5 * (f{i}.p75 - f{i}.p25) AND f{i}.p75 + 3 * (f{i}.p75 - f{i}.p25))"
        )
    return ",\n".join(parts)


_SEQUENTIAL_TRAINING = _sequential(TYPED_METER_DAYS)

SEQUENTIAL_FENCES = f"""
WITH {_SEQUENTIAL_TRAINING},
fences AS ({" UNION ALL ".join(f"SELECT * FROM f{i}" for i in range(len(_FENCED_NAMES)))}),
outs AS (
    SELECT position, coalesce(lead(rows_in) OVER (ORDER BY position), (SELECT count(*) FROM s{len(_FENCED_NAMES)})) AS rows_out
    FROM fences
)
SELECT column_name, CAST(position AS INTEGER) AS position, rows_in, non_null, p25, p75,
       p25 - 1.5 * (p75 - p25) AS lower, p75 + 3 * (p75 - p25) AS upper, rows_out
FROM fences JOIN outs USING (position)
"""

_CLEANED = f"SELECT * FROM s{len(_FENCED_NAMES)} WHERE NOT {_ALL_ZERO}"

CLEAN_NOISE = f"""
WITH {_SEQUENTIAL_TRAINING}
SELECT mp_id, day, area_no, holiday, electro_type, windspeed, lapserate, airpressure, humidity, precipitationraninfall,
       mload, wload, dload, load
FROM ({_CLEANED})
"""


def _repaired_rows(rows_sql: str) -> str:
    """CTEs giving every input row (rid) its repaired dload, load and tload arrays (before any null filter)."""
    return f"""
    rin AS (SELECT row_number() OVER () AS rid, * FROM ({rows_sql})),
    {_TIMELINE},
    per_hour AS (
        SELECT x.rid, x.h, coalesce(x.dl, p.v) AS dl, coalesce(x.ld, c.v) AS ld, n.v AS tl
        FROM (SELECT rid, mp_id, day, h, dload[h + 1] AS dl, load[h + 1] AS ld FROM rin, range(24) r(h)) x
        LEFT JOIN tcells p ON p.mp_id = x.mp_id AND p.day = x.day - 1 AND p.h = x.h
        LEFT JOIN tcells c ON c.mp_id = x.mp_id AND c.day = x.day AND c.h = x.h
        LEFT JOIN tcells n ON n.mp_id = x.mp_id AND n.day = x.day + 1 AND n.h = x.h
    ),
    repaired AS (
        SELECT r.rid, r.mp_id, r.day, r.area_no, r.holiday, r.electro_type, r.windspeed, r.lapserate, r.airpressure,
               r.humidity, r.precipitationraninfall,
               list(p.dl ORDER BY p.h) AS dload, list(p.ld ORDER BY p.h) AS load, list(p.tl ORDER BY p.h) AS tload
        FROM rin r JOIN per_hour p USING (rid)
        GROUP BY ALL
    )"""


def _no_null(c: str) -> str:
    return f"list_bool_and(list_transform({c}, lambda x: x IS NOT NULL))"

_LABELLED = f"""
    SELECT DISTINCT mp_id, day, area_no, holiday, electro_type, windspeed, lapserate, airpressure, humidity,
           precipitationraninfall, dload, load, tload
    FROM repaired
    WHERE area_no IS NOT NULL AND holiday IS NOT NULL AND electro_type IS NOT NULL
      AND windspeed IS NOT NULL AND lapserate IS NOT NULL AND airpressure IS NOT NULL AND humidity IS NOT NULL
      AND precipitationraninfall IS NOT NULL
      AND {_no_null("dload")} AND {_no_null("load")} AND {_no_null("tload")}"""

_LABELLED_CTES = f"{_SEQUENTIAL_TRAINING},\n{_repaired_rows(f'SELECT DISTINCT * FROM ({_CLEANED})')}"

REPAIR_AND_LABEL = f"""
WITH {_LABELLED_CTES}
{_LABELLED}
"""

INCOMPLETE_ROWS = f"""
WITH {_LABELLED_CTES}
SELECT CASE
         WHEN NOT {_no_null("tload")} THEN 'label'
         WHEN NOT {_no_null("load")} THEN 'load'
         WHEN NOT {_no_null("dload")} THEN 'dload'
         WHEN area_no IS NULL OR holiday IS NULL OR electro_type IS NULL THEN 'category'
         WHEN windspeed IS NULL OR lapserate IS NULL OR airpressure IS NULL OR humidity IS NULL
              OR precipitationraninfall IS NULL THEN 'weather'
         ELSE 'complete' END AS reason,
       count(*) AS rows
FROM repaired GROUP BY 1
"""

AREA_DAILY_LOAD = f"""
WITH {_LABELLED_CTES},
labelled AS ({_LABELLED}),
cells AS (SELECT area_no, day, generate_subscripts(load, 1) - 1 AS hour, unnest(load) AS v FROM labelled)
SELECT area_no, day, CAST(hour AS INTEGER) AS hour, count(*) AS rows, sum(v) AS total_load, sum(v) / count(*) AS mean_load
FROM cells GROUP BY area_no, day, hour
"""

CLASS_LOAD_PROFILE = f"""
WITH {_LABELLED_CTES},
labelled AS ({_LABELLED}),
cells AS (SELECT electro_type, holiday, generate_subscripts(load, 1) - 1 AS hour, unnest(load) AS v FROM labelled)
SELECT electro_type, holiday, CAST(hour AS INTEGER) AS hour, count(*) AS rows, avg(v) AS mean_load,
       quantile_cont(v, 0.5) AS p50_load
FROM cells GROUP BY electro_type, holiday, hour
"""

_WEATHER = ("windspeed", "lapserate", "airpressure", "humidity", "precipitationraninfall")

MIN_MAX_WEATHER = f"""
WITH {_SEQUENTIAL_TRAINING},
c AS ({_CLEANED}),
r AS (SELECT {", ".join(f"min({w}) AS lo_{w}, max({w}) AS hi_{w}" for w in _WEATHER)} FROM c)
SELECT mp_id, day,
       {", ".join(f"CASE WHEN hi_{w} > lo_{w} THEN ({w} - lo_{w}) / (hi_{w} - lo_{w}) END AS {w}" for w in _WEATHER)}
FROM c, r
"""

Z_SCORE_WEATHER = f"""
WITH {_SEQUENTIAL_TRAINING},
c AS ({_CLEANED}),
r AS (SELECT {", ".join(f"avg({w}) AS m_{w}, stddev_pop({w}) AS s_{w}" for w in _WEATHER)} FROM c)
SELECT mp_id, day,
       {", ".join(f"CASE WHEN s_{w} > 0 THEN ({w} - m_{w}) / s_{w} END AS {w}" for w in _WEATHER)}
FROM c, r
"""
