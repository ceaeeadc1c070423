"""Voice-menu reports: stored labels, funnel counts, conversion, last labels.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.functions.columns import parse_ts, ts_lit
from callgrid.operators import ivr
from callgrid.operators.legs import CALL_KEY
from callgrid.plans import REPORT_BEGIN, REPORT_END, in_range
from callgrid.sources.ivr_labels import (LabelTable, flatten_ivr_labels, last_label_per_call,
                                         store_database)
from callgrid.sources.tables import Catalog


def _labels(cat: Catalog, with_region: bool = True) -> DataFrame:
    return flatten_ivr_labels(cat.ivr_elements, cat.ivr_details, with_region)


def build_ivr_labels(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Flatten the voice-menu trace into label rows and store them by event date.

    The table is created in the store database under the shared folder
    (a fresh name per run unless ``table`` is given) and read back.
    """
    cat = Catalog(spark, data_dir)
    db = store_database(spark)
    store = LabelTable(spark, table or f"{db}.ivr_labels_{uuid.uuid4().hex[:10]}")
    store.create(_labels(cat))
    return store.read()


_LABELS_SQL = """
lr AS (SELECT DISTINCT d.element_id, d.call_start_date, left(d.var_value, 255) AS event, d.event_ts AS event_dt
       FROM ivr_details d WHERE d.var_name IN ('ReportData', 'EndCall')),
le AS (SELECT lr.event, lr.event_dt, e.element_id, e.call_guid, e.session_id, e.call_start AS start_dt,
              e.call_end AS end_dt, left(e.app_name, 51) AS script_name, left(e.ani, 32) AS ani,
              left(e.dnis, 32) AS dnis
       FROM lr JOIN ivr_elements e ON e.element_id = lr.element_id AND e.call_start_date = lr.call_start_date)
"""

BUILD_IVR_LABELS_SQL = """
WITH """ + _LABELS_SQL + """,
rp AS (SELECT DISTINCT e.call_guid, left(n.var_value, 255) AS region, left(i.var_value, 4) AS region_id
       FROM ivr_elements e
       JOIN ivr_details n ON n.element_id = e.element_id AND n.call_start_date = e.call_start_date
                          AND n.var_name = 'RegionAbonent'
       JOIN ivr_details i ON i.element_id = e.element_id AND i.call_start_date = e.call_start_date
                          AND i.var_name = 'RegionIDAbonent'
       WHERE e.element_name IN ('SET_REGION', 'LOG_Region_City', 'Database_GetRegion'))
SELECT DISTINCT le.call_guid, le.element_id, le.event, le.start_dt, le.end_dt, le.event_dt,
       rp.region_id, rp.region, le.script_name, le.ani, le.dnis, le.session_id
FROM le LEFT JOIN rp ON rp.call_guid = le.call_guid
"""


def _period_labels(cat: Catalog, begin, end) -> DataFrame:
    """Labels with event times in [begin, end), whenever their call started."""
    details = cat.table("ivr_details", in_range("event_ts", begin, end))
    labels = flatten_ivr_labels(cat.ivr_elements, details, False)
    return labels.where((F.col("event_dt") >= ts_lit(parse_ts(begin))) & (F.col("event_dt") < ts_lit(parse_ts(end))))


def labels_after_marker(spark: SparkSession, data_dir: str,
                        begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Voice-menu labels reached at or after each welcome marker of a call."""
    labels = _period_labels(Catalog(spark, data_dir), begin, end)
    return ivr.labels_after_marker(labels).select(
        "call_guid", "marker_dt", "event", "event_dt", "script_name", "dnis")


LABELS_AFTER_MARKER_SQL = """
WITH """ + _LABELS_SQL + """,
l AS (SELECT DISTINCT call_guid, element_id, event, start_dt, end_dt, event_dt, script_name, ani, dnis, session_id
      FROM le WHERE event_dt >= TIMESTAMP '2025-03-01' AND event_dt < TIMESTAMP '2025-04-01')
SELECT b.call_guid, m.event_dt AS marker_dt, b.event, b.event_dt, b.script_name, b.dnis
FROM l m JOIN l b ON b.call_guid = m.call_guid AND b.event_dt >= m.event_dt
WHERE m.event ILIKE 'Begin_NPP_%_Welcome'
"""


def last_ivr_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last voice-menu label of each call, carried to every leg of that call."""
    cat = Catalog(spark, data_dir)
    last = (last_label_per_call(_labels(cat, with_region=False))
            .select("call_guid", F.col("event").alias("last_label"),
                    F.col("event_dt").alias("label_ts"), "script_name").distinct())
    legs = cat.call_legs
    guid_calls = (legs.where(F.col("call_guid").isNotNull())
                  .select("call_guid", *[F.col(k).alias(f"_g_{k}") for k in CALL_KEY]).distinct())
    call_labels = guid_calls.join(last, "call_guid")
    cond = [legs[k] == call_labels[f"_g_{k}"] for k in CALL_KEY]
    return (legs.select("recovery_key", *CALL_KEY).join(call_labels, cond)
            .select("recovery_key", "call_guid", "last_label", "label_ts", "script_name").distinct())


LAST_IVR_LABEL_SQL = """
WITH """ + _LABELS_SQL + """,
l AS (SELECT DISTINCT call_guid, element_id, event, start_dt, end_dt, event_dt, script_name, ani, dnis, session_id FROM le),
t AS (SELECT call_guid, max(event_dt) AS mx FROM l GROUP BY call_guid),
last AS (SELECT DISTINCT l.call_guid, l.event AS last_label, l.event_dt AS label_ts, l.script_name
         FROM l JOIN t ON t.call_guid = l.call_guid AND l.event_dt = t.mx WHERE l.event IS NOT NULL),
legs AS (SELECT DISTINCT * FROM call_legs),
gc AS (SELECT DISTINCT call_guid, router_call_key_day, router_call_key FROM legs WHERE call_guid IS NOT NULL)
SELECT DISTINCT g.recovery_key, last.call_guid, last.last_label, last.label_ts, last.script_name
FROM legs g JOIN gc ON gc.router_call_key_day = g.router_call_key_day AND gc.router_call_key = g.router_call_key
JOIN last ON last.call_guid = gc.call_guid
"""


def _funnel_labels(cat: Catalog, begin, end) -> DataFrame:
    return ivr.labels_after_marker(_period_labels(cat, begin, end))


def ivr_milestone_counts(spark: SparkSession, data_dir: str,
                         begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Label rows after a welcome marker matching each of twenty milestones, per script and number."""
    cat = Catalog(spark, data_dir)
    return ivr.milestone_counts(_funnel_labels(cat, begin, end), ["script_name", "dnis"])


def ivr_funnel_by_region(spark: SparkSession, data_dir: str,
                         begin=REPORT_BEGIN, end=REPORT_END,
                         locations: list[int] | None = None) -> DataFrame:
    """Per location, dialed number and script: milestone counts and conversion ratios.

    Numbers that map to no location, and the excluded script, are left out.
    """
    cat = Catalog(spark, data_dir)
    counts = ivr.milestone_counts(_funnel_labels(cat, begin, end), ["script_name", "dnis"])
    numbers = ivr.location_numbers(cat.name_lookup)
    if locations:
        numbers = numbers.where(F.col("location_id").isin(locations))
    out = (counts.where(F.col("script_name") != rules.FUNNEL_EXCLUDED_SCRIPT)
           .join(numbers, "dnis").where(F.col("location_id").isNotNull()))
    out = ivr.conversion_ratios(out)
    first = ["location_id", "location", "pstn_dnis", "dnis", "script_name"]
    return out.select(*first, *[c for c in out.columns if c not in first])


def ivr_conversion(spark: SparkSession, data_dir: str,
                   begin=REPORT_BEGIN, end=REPORT_END) -> DataFrame:
    """Per location: transfer conversion and the six topic shares from milestone counts."""
    cat = Catalog(spark, data_dir)
    counts = ivr.milestone_counts(_funnel_labels(cat, begin, end), ["script_name", "dnis"])
    numbers = ivr.location_numbers(cat.name_lookup)
    per_loc = (counts.where(F.col("script_name") != rules.FUNNEL_EXCLUDED_SCRIPT)
               .join(numbers, "dnis")
               .groupBy("location_id", "location")
               .agg(*[F.sum(m[0]).alias(m[0]) for m in rules.IVR_MILESTONES]))
    ratios = ivr.conversion_ratios(per_loc)
    return ratios.select("location_id", "location", "entered", "out_of_hours", "client_to_agent",
                         "installer_to_agent", *rules.IVR_TOPICS, "p_transferred",
                         *[f"p_{t}" for t in rules.IVR_TOPICS])


def _milestone_sql(alias: str = "p") -> str:
    cols = []
    for name, pattern, exact in rules.IVR_MILESTONES:
        test = f"lower({alias}.event) = lower('{pattern}')" if exact else f"{alias}.event ILIKE '{pattern}'"
        cols.append(f"count(*) FILTER (WHERE {test}) AS {name}")
    return ",\n       ".join(cols)


_MILESTONE_COUNTS_CTE = """
WITH """ + _LABELS_SQL + """,
l AS (SELECT DISTINCT call_guid, element_id, event, start_dt, end_dt, event_dt, script_name, ani, dnis, session_id
      FROM le WHERE event_dt >= TIMESTAMP '2025-03-01' AND event_dt < TIMESTAMP '2025-04-01'),
p AS (SELECT b.* FROM l m JOIN l b ON b.call_guid = m.call_guid AND b.event_dt >= m.event_dt
      WHERE m.event ILIKE 'Begin_NPP_%_Welcome'),
c AS (SELECT p.script_name, p.dnis,
       """ + _milestone_sql() + """
      FROM p GROUP BY 1, 2),
nums AS (SELECT s.name AS dnis, s.parent_code AS location_id, loc.name AS location,
           (SELECT min(x.name) FROM name_lookup x WHERE x.kind = 'location_number' AND x.detail = 'pstn'
              AND x.parent_code = s.parent_code) AS pstn_dnis
         FROM name_lookup s LEFT JOIN name_lookup loc ON loc.kind = 'location' AND loc.code = s.parent_code
         WHERE s.kind = 'location_number' AND s.detail = 'script')
"""

IVR_MILESTONE_COUNTS_SQL = _MILESTONE_COUNTS_CTE + "SELECT * FROM c"


def _ratio_sql(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN 0.0 ELSE ({num}) * 1.0 / ({den}) END"


_TOPICS_SUM = " + ".join(rules.IVR_TOPICS)

IVR_FUNNEL_BY_REGION_SQL = _MILESTONE_COUNTS_CTE + f"""
SELECT nums.location_id, nums.location, nums.pstn_dnis, c.*,
  {_ratio_sql("client_to_agent + installer_to_agent", "entered - out_of_hours")} AS p_transferred,
  {", ".join(f"{_ratio_sql(t, _TOPICS_SUM)} AS p_{t}" for t in rules.IVR_TOPICS)}
FROM c JOIN nums ON nums.dnis = c.dnis
WHERE c.script_name IS DISTINCT FROM '{rules.FUNNEL_EXCLUDED_SCRIPT}' AND c.script_name IS NOT NULL
  AND nums.location_id IS NOT NULL
"""

IVR_CONVERSION_SQL = _MILESTONE_COUNTS_CTE + f""",
g AS (SELECT nums.location_id, nums.location,
        {", ".join(f"sum({name}) AS {name}" for name, _, _ in rules.IVR_MILESTONES)}
      FROM c JOIN nums ON nums.dnis = c.dnis
      WHERE c.script_name <> '{rules.FUNNEL_EXCLUDED_SCRIPT}'
      GROUP BY 1, 2)
SELECT location_id, location, entered, out_of_hours, client_to_agent, installer_to_agent,
  {", ".join(rules.IVR_TOPICS)},
  {_ratio_sql("client_to_agent + installer_to_agent", "entered - out_of_hours")} AS p_transferred,
  {", ".join(f"{_ratio_sql(t, _TOPICS_SUM)} AS p_{t}" for t in rules.IVR_TOPICS)}
FROM g
"""
