from datetime import datetime

import pytest

from callgrid.operators import legs as lg


LEG_SCHEMA = ("recovery_key long, router_call_key_day int, router_call_key long, date_time timestamp_ntz, "
              "skill_id long, agent_id long, call_disposition int, duration long, ani string")


def _at(minute: int) -> datetime:
    return datetime(2025, 3, 5, 10, minute)


def test_transfer_wait_ties_and_missing_target(spark):
    t = _at
    rows = [
        (1, 1, 7, t(0), 5, 50, 28, 60, "a"),      # transferred source
        (2, 1, 7, t(2), 6, None, 13, 30, "a"),    # queue leg that no agent took
        (3, 1, 7, t(4), 6, 51, 13, 90, "a"),      # target ...
        (4, 1, 7, t(4), 6, 52, 13, 90, "a"),      # ... and a tie at the same end
        (5, 1, 8, t(0), 5, 50, 29, 60, "b"),      # transfer with no later skill leg
    ]
    legs = spark.createDataFrame(rows, LEG_SCHEMA)
    marked = lg.with_neighbour_ends(legs)
    got = sorted((r["recovery_key"], r["target_key"], r["wait_seconds"]) for r in
                 lg.transfer_targets(marked, marked.where(lg.is_transfer())).collect())
    assert got == [(1, 3, 120), (1, 4, 120), (5, None, None)]


def test_multi_leg_callers_span_bounds(spark):
    rows = [  # made-up calls: (key, end, duration, caller)
        (1, 1, 1, datetime(2025, 3, 5, 10, 0, 30), 20, "one-minute"),
        (2, 1, 1, datetime(2025, 3, 5, 10, 1, 5), 10, "one-minute"),
        (3, 1, 2, datetime(2025, 3, 5, 10, 0, 40), 5, "same-minute"),
        (4, 1, 2, datetime(2025, 3, 5, 10, 0, 50), 5, "same-minute"),
        (5, 1, 3, datetime(2025, 3, 5, 10, 0, 0), 0, "single-leg"),
        (6, 1, 4, datetime(2025, 3, 6, 10, 0, 0), 0, "day-long"),
        (7, 1, 4, datetime(2025, 3, 5, 10, 0, 0), 0, "day-long"),
        (8, 1, 5, datetime(2025, 3, 5, 10, 0, 0), 0, None),
        (9, 1, 5, datetime(2025, 3, 5, 10, 5, 0), 0, None),
    ]
    legs = spark.createDataFrame(
        rows, "recovery_key long, router_call_key_day int, router_call_key long, date_time timestamp_ntz, "
              "duration long, ani string")
    assert {r["ani"] for r in lg.multi_leg_callers(legs).collect()} == {"one-minute"}


LEGS = ("recovery_key long, router_call_key_day int, router_call_key long, router_call_key_seq int, date_time timestamp_ntz, "
        "duration long, skill_id long, agent_id long, call_disposition int, ring_time long, delay_time long, talk_time long, "
        "hold_time long, work_time long, digits_dialed string, dnis string, ani string, instrument_port long, "
        "call_type_id long, call_guid string, variable7 string, network_queue_time long, local_queue_time long")
ROUTES = ("recovery_key long, router_call_key_day int, router_call_key long, router_call_key_seq int, date_time timestamp_ntz, "
          "began_routing timestamp_ntz, dialed_number_string string, label string, router_queue_time long, call_type_id long")
NAMES = [("skill", 5, "Sales", None), ("skill", 6, "Support", None), ("transfer_number", None, "700", "Back office"),
         ("dn_direction", None, "100", "Hotline"), ("call_type", 9, "Main line", None)]


def _table(spark, schema, rows):
    names = [field.split()[0] for field in schema.split(",")]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def _leg(key, call, minute, **values):
    return {"recovery_key": key, "router_call_key_day": 1, "router_call_key": call, "router_call_key_seq": 1,
            "date_time": _at(minute), "duration": 60, "ring_time": 0, "delay_time": 0, "talk_time": 40, "hold_time": 0,
            "work_time": 0, "digits_dialed": "100", "ani": "a", "call_type_id": 9, "instrument_port": 1, **values}
