"""Rebuilding each meter's daily curves from the four overlapping copies, and repair.

Every row dated d carries four curves: its own day (``load``) and copies of days
d-31 (``mload``), d-7 (``wload``) and d-1 (``dload``). Re-dated, they give up to four
readings of each meter-day. The *timeline* keeps, per meter, day and hour, the first
non-null reading in the order load, mload, wload, dload; when several rows give a
value at the winning level, the smallest wins.

Rows are then repaired from the timeline of calendar days (never neighbouring rows):

    dload[h] = own value, else timeline(d-1, h)
    load[h]  = own value, else timeline(d, h)
    tload[h] = timeline(d+1, h)            (the next-day labels; other distances can be asked for)

Plan shape: the re-dating is a narrow ``inline`` (no union), the timeline is one hash
aggregate with map-side combining keyed by (meter, day), the day-before/day/day-after
view is a second aggregate over the timeline, and the rows meet it in a single
equi-join on (meter, day). A hot meter id therefore never lands in one task: its
rows are combined map-side in both aggregates, and the join is split by adaptive
skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadcast.functions.curves import any_null_sql, count_known, empty_curve, fill_curve, unpack_curve
from loadcast.schema import CURVE_FAMILIES, HOURS, LAG_DAYS, PRIORITY, PRIORITY_SOURCE

# Days from the timeline's day to the row that it helps: the day before fills ``dload``, the day itself ``load``.
NEIGHBOUR_ROLES = {"prev": 1, "cur": 0}
NEXT_DAY = {"tload": 1}  # label column -> days ahead


def readings(rows: DataFrame, families=CURVE_FAMILIES) -> DataFrame:
    """Each family's curve re-dated to the day it describes: (mp_id, reading_day, priority, curve)."""
    structs = [
        F.struct(
            F.col("mp_id").alias("mp_id"),
            F.date_sub(F.col("day"), LAG_DAYS[fam]).alias("reading_day"),
            F.lit(PRIORITY[fam]).alias("priority"),
            F.col(fam).alias("curve"),
        )
        for fam in families
    ]
    return rows.select(F.inline(F.array(*structs)))


def rebase_lags(rows: DataFrame) -> DataFrame:
    """One row per non-null re-dated cell: (mp_id, reading_day, source, priority, hour, value)."""
    return reading_cells(readings(rows))


def reading_cells(r: DataFrame) -> DataFrame:
    """The non-null cells of re-dated curves."""
    sources = F.create_map(*[x for p, s in sorted(PRIORITY_SOURCE.items()) for x in (F.lit(p), F.lit(s))])
    cells = r.select(
        "mp_id",
        "reading_day",
        "priority",
        F.posexplode("curve").alias("hour", "value"),
    )
    return cells.where(F.col("value").isNotNull()).select(
        "mp_id",
        "reading_day",
        sources[F.col("priority")].alias("source"),
        F.col("priority").cast("int").alias("priority"),
        F.col("hour").cast("int").alias("hour"),
        "value",
    )


def daily_timeline(rows: DataFrame, hours: int = HOURS) -> DataFrame:
    """One reconciled curve per meter and day: (mp_id, day, curve, source).

    ``source`` holds, per hour, the priority of the family whose value won (null when
    no copy had a value). Days that only copies describe are included, as are days
    whose 24 values are all null.
    """
    r = readings(rows)
    priorities = sorted(PRIORITY_SOURCE)
    aggs = [
        F.expr(f"min(CASE WHEN priority = {p} THEN curve[{h}] END) AS v{p}_{h}")
        for h in range(hours)
        for p in priorities
    ]
    per_level = r.groupBy("mp_id", F.col("reading_day").alias("day")).agg(*aggs)
    curve = ", ".join(f"coalesce({', '.join(f'v{p}_{h}' for p in priorities)})" for h in range(hours))
    source = ", ".join(
        "CASE " + " ".join(f"WHEN v{p}_{h} IS NOT NULL THEN {p}" for p in priorities) + " END"
        for h in range(hours)
    )
    return per_level.selectExpr("mp_id", "day", f"array({curve}) AS curve", f"array({source}) AS source")


def timeline_table(timeline: DataFrame, prefix: str = "load", hours: int = HOURS) -> DataFrame:
    """The timeline as flat columns ``load0..23`` plus the number of known hours."""
    return timeline.select(
        "mp_id",
        "day",
        *unpack_curve("curve", prefix, hours),
        count_known("curve", hours).alias("known_hours"),
    )


def neighbour_curves(timeline: DataFrame, hours: int = HOURS, ahead: dict[str, int] | None = None) -> DataFrame:
    """Per meter and day, the timeline curves of the day before (``prev``), the day (``cur``) and days ahead.

    ``ahead`` gives a column and its distance in days for each of the latter; ``next``, the day after, by default. All
    come from one aggregate. Calendar offsets, not row order: a missing day gives a null curve.
    """
    roles = NEIGHBOUR_ROLES | {name: -days for name, days in (ahead or {"next": 1}).items()}
    structs = [
        F.struct(
            F.col("mp_id").alias("mp_id"),
            F.date_add(F.col("day"), shift).alias("day"),
            F.lit(role).alias("role"),
            F.col("curve").alias("curve"),
        )
        for role, shift in roles.items()
    ]
    spread = timeline.select(F.inline(F.array(*structs)))
    aggs = [
        F.expr(f"max(CASE WHEN role = '{role}' THEN curve[{h}] END) AS {role}_{h}") for role in roles for h in range(hours)
    ]
    # Whether a timeline day exists at all, to tell an all-null day from no day.
    flags = [F.expr(f"max(role = '{role}') AS has_{role}") for role in roles]
    agg = spread.groupBy("mp_id", "day").agg(*aggs, *flags)
    curves = [
        f"CASE WHEN has_{role} THEN array({', '.join(f'{role}_{h}' for h in range(hours))}) END AS {role}" for role in roles
    ]
    return agg.selectExpr("mp_id", "day", *curves)


def attach_neighbours(rows: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Left equi-join of rows with their day's neighbour curves (rows sharing a key stay separate)."""
    return rows.join(neighbours, on=["mp_id", "day"], how="left")


def repair(
    rows: DataFrame, timeline: DataFrame | None = None, hours: int = HOURS, labels: dict[str, int] = NEXT_DAY
) -> DataFrame:
    """Rows with ``dload``/``load`` gaps filled from the timeline and labels attached.

    ``labels`` names the label columns and how many days ahead each one lies. The input columns pass through;
    ``mload`` and ``wload`` are dropped. The timeline is built from ``rows`` unless given.
    """
    if timeline is None:
        timeline = daily_timeline(rows, hours)
    ahead = {f"ahead_{name}": days for name, days in labels.items()}
    joined = attach_neighbours(rows, neighbour_curves(timeline, hours, ahead))
    made = {"dload": fill_curve("dload", "prev", hours), "load": fill_curve("load", "cur", hours)}
    made |= {name: F.coalesce(F.col(f"ahead_{name}"), empty_curve(hours)) for name in labels}
    keep = [c for c in rows.columns if c not in ("mload", "wload", *labels)]
    return joined.withColumns(made).select(*keep, *labels)


def complete_rows(df: DataFrame, curve_columns: list[str], scalar_columns: list[str]) -> DataFrame:
    """Rows with no null in any listed column or curve element.

    The nulls are added up, as Spark would move single conditions to one side of the repair's join only. That side
    would then differ from the timeline's, and the work before the join would be done for each.
    """
    terms = [f"`{c}` IS NULL" for c in scalar_columns] + [any_null_sql(c) for c in curve_columns]
    return df.where(F.expr(f"{' + '.join(f'CAST({t} AS INT)' for t in terms)} = 0"))


def keyed_rows(rows: DataFrame) -> DataFrame:
    """Rows with a meter and a day, the only ones that can be complete after repair or help others.

    Spark asks the same of the timeline's side of the repair by itself. Where rows are prepared or deduplicated first, both
    sides are then the same, and it does that work once.
    """
    return rows.where(F.col("mp_id").isNotNull() & F.col("day").isNotNull())


def repaired_curves(rows: DataFrame) -> DataFrame:
    """(mp_id, day, dload, load, tload) for rows complete after repair, repeats removed."""
    repaired = repair(keyed_rows(rows)).select("mp_id", "day", "dload", "load", "tload")
    return complete_rows(repaired, ["dload", "load", "tload"], ["mp_id", "day"]).dropDuplicates()
