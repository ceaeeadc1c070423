import pytest
from pyspark.sql import functions as F

from callgrid.functions import rules
from callgrid.plans import ivr_reports as ir
from rowcompare import assert_same_rows, duck

CASES = [
    (ir.build_ivr_labels, ir.BUILD_IVR_LABELS_SQL),
    (ir.labels_after_marker, ir.LABELS_AFTER_MARKER_SQL),
    (ir.last_ivr_label, ir.LAST_IVR_LABEL_SQL),
    (ir.ivr_milestone_counts, ir.IVR_MILESTONE_COUNTS_SQL),
    (ir.ivr_funnel_by_region, ir.IVR_FUNNEL_BY_REGION_SQL),
    (ir.ivr_conversion, ir.IVR_CONVERSION_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(query(spark, data_dir), sql, data_dir)




@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_milestone_counts_match_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    sql = ir.LABELS_AFTER_MARKER_SQL.split("SELECT b.call_guid")[0] + (
        "SELECT b.script_name, b.dnis, b.event FROM l m JOIN l b ON b.call_guid = m.call_guid "
        "AND b.event_dt >= m.event_dt WHERE m.event ILIKE 'Begin_NPP_%_Welcome'")
    sums = []
    for name, pattern, exact in rules.IVR_MILESTONES:
        cond = f"lower(event) = lower('{pattern}')" if exact else f"event ILIKE '{pattern}'"
        sums.append(f"count(*) FILTER (WHERE {cond}) AS {name}")
    full = f"WITH x AS ({sql}) SELECT script_name, dnis, {', '.join(sums)} FROM x GROUP BY 1, 2"
    assert_same_rows(ir.ivr_milestone_counts(spark, data_dir), full, data_dir)


def test_funnel_and_conversion_have_rows(spark, small_dir):
    funnel = ir.ivr_funnel_by_region(spark, small_dir)
    conv = ir.ivr_conversion(spark, small_dir)
    assert funnel.count() > 0 and conv.count() > 0
    assert funnel.where(F.col("script_name") == rules.FUNNEL_EXCLUDED_SCRIPT).count() == 0
    row = conv.agg(F.sum("entered"), F.max("p_transferred")).first()
    assert row[0] > 0 and 0 <= row[1]


def test_conversion_zero_divisor(spark):
    from callgrid.operators.ivr import conversion_ratios
    cols = [m[0] for m in rules.IVR_MILESTONES]
    df = spark.createDataFrame([tuple([0] * len(cols))], ", ".join(f"{c} long" for c in cols))
    row = conversion_ratios(df).first()
    assert row["p_transferred"] == 0 and row["p_topic_sale"] == 0
