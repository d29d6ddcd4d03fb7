"""Enriched flights and scoring lookups on the small tables, against plain Python."""

from __future__ import annotations

from collections import Counter

from contrail.plans import model_jobs, star_reports
from contrail.sources.tables import read_flights


def test_enriched_flights_carry_the_metrics_of_their_dimensions(spark, sf0001):
    rows = star_reports.flights_enriched(spark, sf0001)
    assert len(set(rows.columns)) == len(rows.columns)
    got = rows.select("AirlineCode", "OriginAirportCode", "DestAirportCode", "StatePair", "AirlineFlightCount",
                      "OriginDepartureFlightCount", "DestArrivalFlightCount", "RouteFlightCount").collect()
    flights = read_flights(spark, sf0001).collect()
    assert len(got) == len(flights)
    airlines = Counter(f.Marketing_Airline_Network for f in flights)
    origins, dests = Counter(f.Origin for f in flights), Counter(f.Dest for f in flights)

    def pair(*codes):
        return "-".join(c for c in codes if c is not None)

    routes = Counter((f.Origin, f.Dest, pair(f.OriginState, f.DestState)) for f in flights)
    for r in got:
        assert r.AirlineFlightCount == (airlines[r.AirlineCode] if r.AirlineCode else None)
        assert (r.OriginDepartureFlightCount, r.DestArrivalFlightCount) == (origins[r.OriginAirportCode], dests[r.DestAirportCode])
        assert r.RouteFlightCount == routes[r.OriginAirportCode, r.DestAirportCode, r.StatePair]


def test_scoring_lookups_hold_delay_rates(spark, sf0001):
    history = [f for f in read_flights(spark, sf0001).collect() if f.FlightDate and f.FlightDate.year <= 2023]
    got = {(r.lookup, r.code, r.Month): r for r in model_jobs.scoring_lookups(spark, sf0001).collect()}
    code = max(Counter(f.Origin.strip().upper() for f in history).items(), key=lambda item: item[1])[0]
    for month in [None, 7]:
        mine = [f for f in history if f.Origin.strip().upper() == code and month in (None, f.Month)]
        late = [f.ArrDel15 for f in mine if f.Cancelled == 0 and f.Diverted == 0 and f.ArrDel15 is not None]
        row = got["origin", code, month]
        assert row.flight_count == len(mine) and abs(row.delay_rate - sum(late) / len(late)) < 1e-12
    assert {r.lookup for r in got.values()} == {"airline", "origin", "dest", "route"}
    assert any(r.avg_distance for r in got.values() if r.lookup == "route")


def test_a_later_session_finds_the_saved_model(spark, sf0001):
    before = model_jobs.model_dir(spark, sf0001)
    folder = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(folder.rsplit("/", 1)[0])  # as a new session does
    assert spark.sparkContext.getCheckpointDir() != folder
    assert model_jobs.model_dir(spark, sf0001) == before
