"""Row features and measures on small hand-built rows, including boundary values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.functions import features as fx
from contrail.functions.measures import reliability_score
from contrail.functions.rounding import ratio_round


def rows(spark, schema, data):
    return spark.createDataFrame(data, schema)


def test_clock_parts_boundaries(spark):
    df = rows(spark, "t int", [(0,), (5,), (930,), (2359,), (2400,), (1260,), (2401,), (-1,), (None,), (9999,)])
    h, m, t = fx.clock_parts(F.col("t"))
    got = {r[0]: (r[1], r[2], r[3]) for r in df.select("t", h, m, t).collect()}
    assert got[0] == (0, 0, "00:00")
    assert got[5] == (0, 5, "00:05")
    assert got[930] == (9, 30, "09:30")
    assert got[2359] == (23, 59, "23:59")
    assert got[2400] == (0, 0, "00:00")
    for bad in (1260, 2401, -1, None, 9999):
        assert got[bad] == (None, None, None)


def test_scheduled_elapsed_wraps_midnight(spark):
    df = rows(spark, "d int, a int", [(2330, 100), (900, 1030), (None, 1030)])
    dh, dm, _ = fx.clock_parts(F.col("d"))
    ah, am, _ = fx.clock_parts(F.col("a"))
    out = [r[0] for r in df.select(fx.scheduled_elapsed(dh, dm, ah, am)).collect()]
    assert out == [90, 90, None]


def test_calendar_and_periods(spark):
    df = rows(spark, "Year int, Month int, DayOfWeek int", [(2025, 7, 6), (2025, 12, 1), (2025, 13, 3)])
    out = df.select(*[v.alias(k) for k, v in fx.calendar_columns().items()]).collect()
    assert (out[0].WeekendIndicator, out[0].SeasonIndicator, out[0].YearMonth) == (1, "Summer", "2025-07")
    assert (out[1].WeekendIndicator, out[1].SeasonIndicator) == (0, "Winter")
    assert out[2].SeasonIndicator == "Unknown" and out[2].FlightYearMonth is None


@pytest.mark.parametrize("hour,training,serving,peak_t,peak_s", [
    (None, "Unknown", "Unknown", 0, 0), (4, "Night", "Night", 0, 0), (5, "Morning", "Morning", 0, 0),
    (6, "Morning", "Morning", 1, 0), (8, "Morning", "Morning", 1, 1), (11, "Morning", "Morning", 0, 0),
    (12, "Afternoon", "Afternoon", 0, 0), (16, "Afternoon", "Afternoon", 1, 1), (17, "Evening", "Evening", 1, 1),
    (20, "Evening", "Evening", 0, 0), (21, "Evening", "Night", 0, 0), (22, "Night", "Night", 0, 0)])
def test_periods_under_both_rule_sets(spark, hour, training, serving, peak_t, peak_s):
    df = rows(spark, "h int", [(hour,)])
    h = F.col("h")
    r = df.select(fx.day_period(h), fx.day_period(h, "serving"), fx.peak_hour(h), fx.peak_hour(h, "serving")).first()
    assert tuple(r) == (training, serving, peak_t, peak_s)


def test_delay_category_thresholds(spark):
    data = [(-1,), (0,), (14,), (15,), (16,), (60,), (61,), (None,)]
    df = rows(spark, "ArrDelay int", data)
    got = [r[0] for r in df.select(fx.delay_category(F.col("ArrDelay"))).collect()]
    assert got == ["On Time", "On Time", "On Time", "On Time", "Minor Delay", "Minor Delay", "Major Delay",
                   "Not Available"]


def test_delay_flags_and_status(spark):
    df = rows(spark, "DepDelay int, ArrDelay int, Cancelled int, Diverted int",
              [(10, 45, 0, 0), (None, None, 1, 0), (None, None, None, None), (3, None, 0, 0), (0, None, 0, 1)])
    out = df.select(*[v.alias(k) for k, v in fx.delay_status_columns().items()]).collect()
    assert (out[0].HasDepDelay, out[0].HasArrDelay, out[0].DelayCategory, out[0].FlightStatus) == (
        1, 1, "Minor Delay", "Completed")
    assert out[0].CompletedFlightFlag == 1
    assert out[1].FlightStatus == "Cancelled" and out[1].ArrDelayNullExceptionFlag == 0
    assert out[2].FlightStatus == "Unknown" and out[2].ArrDelayNullExceptionFlag == 1
    assert out[3].ArrDelayNullExceptionFlag == 1 and out[3].DeparturePerformanceType == "Delayed"
    assert out[4].FlightStatus == "Diverted" and out[4].DeparturePerformanceType == "On Time"


def test_status_every_flag_pair(spark):
    vals = [0, 1, None]
    data = [(c, d) for c in vals for d in vals]
    df = rows(spark, "Cancelled int, Diverted int", data)
    got = [r[0] for r in df.select(fx.flight_status(F.col("Cancelled"), F.col("Diverted"))).collect()]
    expect = ["Completed" if (c == 0 and d == 0) else "Cancelled" if c == 1 else "Diverted" if d == 1 else "Unknown"
              for c, d in data]
    assert got == expect


def test_primary_cause_ties_and_none(spark):
    schema = "CarrierDelay int, WeatherDelay int, NASDelay int, SecurityDelay int, LateAircraftDelay int"
    df = rows(spark, schema, [(None,) * 5, (0, 0, 0, 0, 0), (5, 5, 0, 0, 0), (0, 0, 7, 0, 7), (1, 2, 3, 4, 9)])
    out = df.select(*[v.alias(k) for k, v in fx.cause_columns().items()]).collect()
    assert [r.PrimaryDelayCause for r in out] == ["None", "None", "Carrier", "NAS", "Late Aircraft"]
    assert [r.TotalRecordedCauseDelay for r in out] == [0, 0, 10, 14, 19]
    assert [r.DelayCauseFlag for r in out] == [0, 0, 1, 1, 1]


def test_distance_duration_categories(spark):
    df = rows(spark, "Distance int, AirTime int, TaxiOut int, TaxiIn int",
              [(499, 100, 10, 9), (500, 0, 10, 10), (1499, 60, None, 5), (1500, 90, 20, 10), (None, 120, 0, 0)])
    out = df.select(*[v.alias(k) for k, v in fx.duration_distance_columns().items()]).collect()
    assert [r.DistanceCategory for r in out] == ["Short Haul", "Medium Haul", "Medium Haul", "Long Haul",
                                                 "Not Available"]
    assert [r.TotalFlightTimeMinutes for r in out] == [119, 20, None, 120, 120]
    assert [r.FlightDurationCategory for r in out] == ["Short", "Short", "Not Available", "Medium", "Medium"]
    assert [r.AverageFlightSpeedMph for r in out] == [299.4, None, 1499.0, 1000.0, None]


def test_codeshare_and_names(spark):
    df = rows(spark, "Marketing_Airline_Network string, Operating_Airline string, "
                     "Operated_or_Branded_Code_Share_Partners string",
              [("AA", "AA", "AA"), ("AA", "OO", "AA"), ("DL", "DL", "dl_codeshare"), (None, "OO", None),
               ("ZZ", None, None)])
    out = df.select(*[v.alias(k) for k, v in fx.carrier_columns().items()]).collect()
    assert [r.CodeshareFlag for r in out] == [0, 1, 1, 0, 0]
    assert out[0].MarketingAirlineLabel == "AA - American Airlines"
    assert out[3].MarketingAirlineName == "Unknown Airline" and out[3].MarketingAirlineLabel == "Unknown Airline"
    assert out[4].MarketingAirlineLabel == "ZZ - Unknown Airline"


def test_route_region_and_keys(spark):
    df = rows(spark, "FlightDate date, Marketing_Airline_Network string, Operating_Airline string, "
                     "Flight_Number_Marketing_Airline int, Origin string, Dest string, CRSDepTime int, "
                     "OriginState string, DestState string",
              [(None, None, None, None, "JFK", "LAX", 5, "NY", "CA"),
               (None, "AA", "AA", 12, "AAA", "BBB", None, "PR", "XX")])
    cols = {**fx.route_columns(), **fx.region_columns(), **fx.key_columns()}
    out = df.select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert out[0].Route == "JFK-LAX" and out[0].IntraStateRouteFlag == 0
    assert (out[0].OriginRegion, out[0].DestRegion) == ("Northeast", "West")
    assert (out[1].OriginRegion, out[1].DestRegion) == ("Other", "Unknown")
    assert out[0].FlightKey == "UNK|UNK|JFK|LAX|0005"
    assert out[1].FlightKey == "AA|12|AAA|BBB|0000"
    assert out[0].DateKey is None
    # SHA-256 of the carrier code; NULL codes hash as 'UNK'.
    assert out[1].MarketingAirlineKey == "58bb119c35513a451d24dc20ef0e9031ec85b35bfc919d263e7e5d9868909cb5"


@pytest.mark.parametrize("n,d,k,want", [(1, 8, 2, 0.13), (-1, 8, 2, -0.13), (1005, 1000, 2, 1.01),
                                        (5, 2, 0, 3.0), (-5, 2, 0, -3.0), (1, 3, 4, 0.3333), (0, 5, 2, 0.0),
                                        (7, 0, 2, None)])
def test_ratio_round_half_away_from_zero(spark, n, d, k, want):
    df = rows(spark, "n long, d long", [(n, d)])
    assert df.select(ratio_round(F.col("n"), F.col("d"), k)).first()[0] == want


def test_reliability_score_null_rate_counts_as_zero(spark):
    df = rows(spark, "a long, b long, c long, v long, n long", [(3, 4, 1, 0, 10), (0, 0, 10, 0, 10)])
    got = [r[0] for r in df.select(reliability_score(*[F.col(c) for c in "abcvn"])).collect()]
    # 100 * (0.7 * 0.75 + 0.2 * 0.9 + 0.1 * 1.0) = 80.5; with no eligible flights only the rest counts
    assert got == [80.5, 10.0]
