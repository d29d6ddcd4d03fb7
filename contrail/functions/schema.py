"""Column lists and types of the typed flight layer."""

from __future__ import annotations

from pyspark.sql import types as T

# The 35 columns of the typed flight layer, in their stored order.
FLIGHT_COLUMNS = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Marketing_Airline_Network", "Operating_Airline",
    "Operated_or_Branded_Code_Share_Partners", "Flight_Number_Marketing_Airline",
    "Origin", "OriginCityName", "OriginState", "OriginStateName",
    "Dest", "DestCityName", "DestState", "DestStateName",
    "CRSDepTime", "CRSArrTime", "DepDelay", "ArrDelay", "DepDel15", "ArrDel15",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "Cancelled", "Diverted", "Distance", "AirTime", "TaxiOut", "TaxiIn",
]

STRING_COLUMNS = [
    "Marketing_Airline_Network", "Operating_Airline",
    "Operated_or_Branded_Code_Share_Partners",
    "Origin", "OriginCityName", "OriginState", "OriginStateName",
    "Dest", "DestCityName", "DestState", "DestStateName",
]

DATE_COLUMNS = ["FlightDate"]

INT_COLUMNS = [c for c in FLIGHT_COLUMNS if c not in STRING_COLUMNS and c not in DATE_COLUMNS]

# Code columns that are upper-cased when values are standardised.
CODE_COLUMNS = [
    "Marketing_Airline_Network", "Operating_Airline",
    "Operated_or_Branded_Code_Share_Partners", "Origin", "Dest", "OriginState", "DestState",
]

# The natural key of a scheduled flight leg.
BUSINESS_KEY = [
    "FlightDate", "Marketing_Airline_Network", "Flight_Number_Marketing_Airline",
    "Origin", "Dest", "CRSDepTime",
]

CAUSE_COLUMNS = ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]

# Measures profiled by the statistics operators.
MEASURE_COLUMNS = [
    "DepDelay", "ArrDelay", "TaxiOut", "TaxiIn", "AirTime", "Distance",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]


def flight_schema() -> T.StructType:
    """StructType of the typed flight layer (all columns nullable)."""
    fields = []
    for name in FLIGHT_COLUMNS:
        if name in STRING_COLUMNS:
            dtype = T.StringType()
        elif name in DATE_COLUMNS:
            dtype = T.DateType()
        else:
            dtype = T.IntegerType()
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)
