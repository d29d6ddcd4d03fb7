"""Aircraft turnarounds, alert thresholds and one-hot places on small made-up rows, against plain Python."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from contrail.operators import aircraft, monitoring, one_hot


def test_previous_legs_across_months(spark):
    dice = random.Random(3)
    start = dt.datetime(2024, 1, 30)
    legs = []
    for i in range(300):
        left = start + dt.timedelta(hours=dice.randrange(24 * 70))
        landed = dice.choice([None, left + dt.timedelta(minutes=dice.randrange(30, 3000), seconds=30)])
        legs.append((i, dice.choice(["n1", "N1 ", "N2", "", None]), dice.choice("AB"), dice.choice("AB"), left, landed,
                     dice.choice([None, -5, 20, 50]), dice.choice([None, -5, 20, 50]), dice.choice([0, 0, 0, 1, None])))
    table = spark.createDataFrame(legs, "leg_id long, Tail_Number string, Origin string, Dest string, ActualDeparture timestamp, "
                                        "ActualArrival timestamp, DepDelay int, ArrDelay int, Cancelled int")
    counting = {}
    for leg in legs:
        if leg[8] == 0 and (leg[1] or "").strip():
            counting[leg[1].strip().upper(), leg[4]] = leg
    want, before = set(), {}
    for (tail, left), leg in sorted(counting.items()):
        last = before.get(tail)
        before[tail] = leg
        if last and last[3] == leg[2] and last[5] and last[5] <= left:
            late = None if last[7] is None or leg[6] is None else max(0, min(last[7], leg[6]))
            want.add((leg[0], tail, last[0], int((left - last[5]).total_seconds() // 60), late))
        else:
            want.add((leg[0], tail, None, None, None))
    got = list(map(tuple, aircraft.turnarounds(table).collect()))
    assert len(got) == len(want) and set(got) == want and any(r[2] is not None for r in want)


def test_a_chain_of_delays_goes_on_into_later_months(spark):
    start = dt.datetime(2024, 1, 31, 12)
    delays = [0, 40, 30, 20, 5, 60, 50, 10]  # a leg is late by what the leg before it brought along
    legs = [(i, "N1", "AB"[i % 2], "BA"[i % 2], start + dt.timedelta(days=16 * i), start + dt.timedelta(days=16 * i, hours=1),
             delays[i - 1] if i else 0, late, 0) for i, late in enumerate(delays)]
    table = spark.createDataFrame(legs, "leg_id long, Tail_Number string, Origin string, Dest string, ActualDeparture timestamp, "
                                        "ActualArrival timestamp, DepDelay int, ArrDelay int, Cancelled int")
    chains = sorted(map(tuple, aircraft.delay_chains(table).collect()))
    assert chains == [(1, "N1", "B", 3, 90, 4), (5, "N1", "B", 2, 110, 7)]
    assert aircraft.delay_chains(table.limit(0)).isEmpty()


def test_alert_thresholds(spark):
    dice = random.Random(4)
    flights = [(dice.randrange(2), dice.choice([0.0, 0.05, 0.1, 0.15, 0.7, 1.0, dice.random()])) for _ in range(500)]
    got = monitoring.alert_thresholds(spark.createDataFrame(flights, "label int, prob_delayed double")).collect()
    assert [r.threshold_pct for r in got] == list(range(5, 100, 5))
    for row in got:
        hit, false = (sum(label == x and p * 100 >= row.threshold_pct for label, p in flights) for x in (1, 0))
        assert (row.caught, row.false_alarms) == (hit, false)
        assert row.delayed_flights == sum(label for label, _ in flights)
        assert row.precision == hit / (hit + false) and row.recall == hit / row.delayed_flights
    empty = monitoring.alert_thresholds(spark.createDataFrame([], "label int, prob_delayed double")).collect()
    assert {tuple(r)[1:] for r in empty} == {(0, 0, 0, 0, None, None)} and len(empty) == 19


def test_later_values_get_the_place_for_unknown_ones(spark):
    inputs = {"a": F.col("a"), "b": F.col("b")}
    places = one_hot.fit(spark.createDataFrame([("x", 1), ("y", 2), ("y", 2), (None, 3)], "a string, b int"), inputs)
    later = spark.createDataFrame([("y", 1), ("new", 2), (None, None)], "a string, b int")
    assert places.size == 7
    assert [r[0] for r in later.select(one_hot.active_places(places, inputs)).collect()] == [[0, 4], [2, 3], [2, 6]]
    assert one_hot.fit(later.limit(0), inputs).size == 2


def test_alert_thresholds_compute_each_probability_once(spark):
    flights = spark.range(10).select((F.col("id") % 2).cast("int").alias("label"), F.sqrt(F.col("id") / 10).alias("prob_delayed"))
    plan = monitoring.alert_thresholds(flights)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("SQRT") == 1 and "AS prob_delayed" in plan
