"""Row-level flight features as pure column expressions.

Every function returns columns built from built-in Spark functions, so the
features stay inside whole-stage code generation and add no shuffle.  Functions
named ``*_columns`` return an ordered dict ``name -> Column`` ready for
``DataFrame.withColumns``; they only read the columns they need, so Catalyst
prunes everything else at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.lookups import airline_label, airline_name, region
from contrail.functions.rounding import ratio_round

C = F.col


# --------------------------------------------------------------------- clocks
def clock_parts(clock: Column) -> tuple[Column, Column, Column]:
    """Hour, minute and 'HH:MM' of a local HHMM clock; 2400 is midnight.

    All three are NULL unless the hour is 0-23 and the minute 0-59.
    """
    v = F.when(clock == 2400, F.lit(0)).otherwise(clock)
    hour = F.floor(v / 100).cast("int")
    minute = F.pmod(v, F.lit(100)).cast("int")
    valid = hour.between(0, 23) & minute.between(0, 59)
    return (
        F.when(valid, hour),
        F.when(valid, minute),
        F.when(valid, F.format_string("%02d:%02d", hour, minute)),
    )


def clock_columns(df_cols=None) -> dict[str, Column]:
    dh, dm, dt = clock_parts(C("CRSDepTime"))
    ah, am, at = clock_parts(C("CRSArrTime"))
    return {
        "DepartureHour": dh, "DepartureMinute": dm, "DepartureTimeHHMM": dt,
        "ArrivalHour": ah, "ArrivalMinute": am, "ArrivalTimeHHMM": at,
    }


def scheduled_elapsed(dep_hour, dep_minute, arr_hour, arr_minute) -> Column:
    """Scheduled minutes between local clocks, wrapping over midnight (no time zones)."""
    return F.pmod(arr_hour * 60 + arr_minute - dep_hour * 60 - dep_minute + 1440, F.lit(1440)).cast("int")


# ------------------------------------------------------------------- calendar
def season(month: Column) -> Column:
    return (
        F.when(month.isin(12, 1, 2), "Winter")
        .when(month.isin(3, 4, 5), "Spring")
        .when(month.isin(6, 7, 8), "Summer")
        .when(month.isin(9, 10, 11), "Fall")
        .otherwise("Unknown")
    )


def weekend(day_of_week: Column) -> Column:
    return F.when(day_of_week.isin(6, 7), F.lit(1)).otherwise(F.lit(0))


def year_month_text(year: Column, month: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def first_of_month(year: Column, month: Column) -> Column:
    ok = year.between(1, 9999) & month.between(1, 12)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def calendar_columns() -> dict[str, Column]:
    return {
        "WeekendIndicator": weekend(C("DayOfWeek")),
        "SeasonIndicator": season(C("Month")),
        "YearMonth": year_month_text(C("Year"), C("Month")),
        "FlightYearMonth": first_of_month(C("Year"), C("Month")),
    }


def day_period(hour: Column, rules: str = "training") -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-21 (17-20 under serving rules), else Night."""
    evening_end = 21 if rules == "training" else 20
    return (
        F.when(hour.isNull(), "Unknown")
        .when(hour.between(5, 11), "Morning")
        .when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, evening_end), "Evening")
        .otherwise("Night")
    )


def peak_hour(hour: Column, rules: str = "training") -> Column:
    """1 for departures at 6-9 or 16-19 (7-9 or 16-19 under serving rules)."""
    morning_start = 6 if rules == "training" else 7
    return F.when(hour.between(morning_start, 9) | hour.between(16, 19), F.lit(1)).otherwise(F.lit(0))


# ---------------------------------------------------------------------- route
def route_name(origin: Column, dest: Column) -> Column:
    """'Origin-Dest' with NULL parts skipped, so it is never NULL."""
    return F.concat_ws("-", origin, dest)


def route_columns() -> dict[str, Column]:
    return {
        "Route": route_name(C("Origin"), C("Dest")),
        "StatePair": route_name(C("OriginState"), C("DestState")),
        "IntraStateRouteFlag": F.when(
            C("OriginState").isNotNull() & C("DestState").isNotNull()
            & (C("OriginState") == C("DestState")), F.lit(1)).otherwise(F.lit(0)),
    }


def region_columns() -> dict[str, Column]:
    return {"OriginRegion": region(C("OriginState")), "DestRegion": region(C("DestState"))}


# ----------------------------------------------------------------------- keys
def flight_key() -> Column:
    """Readable key 'yyyy-MM-dd|carrier|number|origin|dest|HHMM'."""
    unk = F.lit("UNK")
    return F.concat_ws(
        "|",
        F.date_format(C("FlightDate"), "yyyy-MM-dd"),
        F.coalesce(C("Marketing_Airline_Network"), unk),
        F.coalesce(C("Flight_Number_Marketing_Airline").cast("string"), unk),
        F.coalesce(C("Origin"), unk),
        F.coalesce(C("Dest"), unk),
        F.lpad(F.coalesce(C("CRSDepTime").cast("string"), F.lit("0000")), 4, "0"),
    )


def date_key(date: Column) -> Column:
    return F.date_format(date, "yyyyMMdd").cast("int")


def hash_key(code: Column) -> Column:
    """SHA-256 hex of a code; NULL codes hash as 'UNK'."""
    return F.sha2(F.coalesce(code, F.lit("UNK")), 256)


def key_columns() -> dict[str, Column]:
    return {
        "FlightKey": flight_key(),
        "DateKey": date_key(C("FlightDate")),
        "MarketingAirlineKey": hash_key(C("Marketing_Airline_Network")),
        "OperatingAirlineKey": hash_key(C("Operating_Airline")),
        "OriginAirportKey": hash_key(C("Origin")),
        "DestAirportKey": hash_key(C("Dest")),
        "RouteKey": F.sha2(route_name(C("Origin"), C("Dest")), 256),
    }


# ------------------------------------------------------ duration and distance
def duration_category(minutes: Column) -> Column:
    return (F.when(minutes.isNull(), "Not Available").when(minutes < 120, "Short")
            .when(minutes < 240, "Medium").otherwise("Long"))


def distance_category(distance: Column) -> Column:
    return (F.when(distance.isNull(), "Not Available").when(distance < 500, "Short Haul")
            .when(distance < 1500, "Medium Haul").otherwise("Long Haul"))


def duration_distance_columns() -> dict[str, Column]:
    complete = C("AirTime").isNotNull() & C("TaxiOut").isNotNull() & C("TaxiIn").isNotNull()
    total = F.when(complete, C("AirTime") + C("TaxiOut") + C("TaxiIn")).cast("int")
    return {
        "FlightTimeCompleteFlag": F.when(complete, F.lit(1)).otherwise(F.lit(0)),
        "TotalFlightTimeMinutes": total,
        "FlightDurationCategory": duration_category(total),
        "AverageFlightSpeedMph": F.when(
            C("Distance").isNotNull() & (C("AirTime") > 0),
            ratio_round(C("Distance") * 60, C("AirTime"), 2, wide=False)),
        "DistanceCategory": distance_category(C("Distance")),
    }


# ---------------------------------------------------------- delays and status
def performance_type(delay: Column) -> Column:
    return (F.when(delay.isNull(), "Not Available").when(delay < 0, "Early")
            .when(delay == 0, "On Time").otherwise("Delayed"))


def delay_category(arr_delay: Column) -> Column:
    return (F.when(arr_delay.isNull(), "Not Available").when(arr_delay <= 15, "On Time")
            .when(arr_delay <= 60, "Minor Delay").otherwise("Major Delay"))


def flight_status(cancelled: Column, diverted: Column) -> Column:
    return (F.when(cancelled == 1, "Cancelled").when(diverted == 1, "Diverted")
            .when((cancelled == 0) & (diverted == 0), "Completed").otherwise("Unknown"))


def is_completed(cancelled: Column = None, diverted: Column = None) -> Column:
    """Cancelled = 0 and Diverted = 0.

    A NULL flag yields NULL, which filters, conditional counts and CASE all read
    as false; keeping the plain comparison lets the filter reach the Parquet scan.
    """
    c = C("Cancelled") if cancelled is None else cancelled
    d = C("Diverted") if diverted is None else diverted
    return (c == 0) & (d == 0)


def delay_status_columns() -> dict[str, Column]:
    status = flight_status(C("Cancelled"), C("Diverted"))
    return {
        "HasDepDelay": F.when(C("DepDelay").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        "HasArrDelay": F.when(C("ArrDelay").isNotNull(), F.lit(1)).otherwise(F.lit(0)),
        "ArrDelayNullExceptionFlag": F.when(
            C("ArrDelay").isNull() & (F.coalesce(C("Cancelled"), F.lit(0)) == 0)
            & (F.coalesce(C("Diverted"), F.lit(0)) == 0), F.lit(1)).otherwise(F.lit(0)),
        "DeparturePerformanceType": performance_type(C("DepDelay")),
        "ArrivalPerformanceType": performance_type(C("ArrDelay")),
        "DelayCategory": delay_category(C("ArrDelay")),
        "FlightStatus": status,
        "CompletedFlightFlag": F.when(status == "Completed", F.lit(1)).otherwise(F.lit(0)),
    }


# Cause columns and the display names used for the primary cause, in tie order.
CAUSE_NAMES = [
    ("CarrierDelay", "Carrier"),
    ("WeatherDelay", "Weather"),
    ("NASDelay", "NAS"),
    ("SecurityDelay", "Security"),
    ("LateAircraftDelay", "Late Aircraft"),
]


def cause_columns() -> dict[str, Column]:
    filled = {f"{c}Filled": F.coalesce(C(c), F.lit(0)) for c, _ in CAUSE_NAMES}
    total = sum(filled.values(), F.lit(0))
    largest = F.greatest(*filled.values())
    primary = F.when(total == 0, F.lit("None"))
    for (c, name) in CAUSE_NAMES:
        primary = primary.when(filled[f"{c}Filled"] == largest, F.lit(name))
    out = dict(filled)
    out["TotalRecordedCauseDelay"] = total.cast("int")
    out["DelayCauseFlag"] = F.when(total > 0, F.lit(1)).otherwise(F.lit(0))
    out["PrimaryDelayCause"] = primary
    return out


# -------------------------------------------------------------------- carriers
def codeshare_flag() -> Column:
    partner = F.coalesce(F.upper(C("Operated_or_Branded_Code_Share_Partners")).contains("CODESHARE"),
                         F.lit(False))
    differ = F.coalesce(C("Marketing_Airline_Network") != C("Operating_Airline"), F.lit(False))
    return F.when(partner | differ, F.lit(1)).otherwise(F.lit(0))


def carrier_columns() -> dict[str, Column]:
    return {
        "CodeshareFlag": codeshare_flag(),
        "MarketingAirlineName": airline_name(C("Marketing_Airline_Network")),
        "OperatingAirlineName": airline_name(C("Operating_Airline")),
        "MarketingAirlineLabel": airline_label(C("Marketing_Airline_Network")),
        "OperatingAirlineLabel": airline_label(C("Operating_Airline")),
    }


# -------------------------------------------------------------------- extended
def extended_columns() -> dict[str, Column]:
    ground = C("TaxiOut") + C("TaxiIn")
    return {
        "WeekOfYear": F.weekofyear(C("FlightDate")),
        "MonthName": F.date_format(C("FlightDate"), "MMMM"),
        "DayName": F.date_format(C("FlightDate"), "EEEE"),
        "AirTimeHours": C("AirTime") / F.lit(60.0),
        "AirTimeCategory": F.when(C("AirTime").isNull(), F.lit(None).cast("string"))
        .when(C("AirTime") < 90, "Short").when(C("AirTime") < 180, "Medium").otherwise("Long"),
        "DistanceKM": C("Distance") * F.lit(1.60934),
        "GroundTime": ground.cast("int"),
        "LongFlightFlag": F.when(C("AirTime") > 180, F.lit(1)).otherwise(F.lit(0)),
        "LongHaulFlag": F.when(C("Distance") > 1500, F.lit(1)).otherwise(F.lit(0)),
        "TaxiDelay": F.when(ground > 30, F.lit(1)).otherwise(F.lit(0)),
    }
