"""Fixed code lookups (carrier names, census regions) as literal map columns.

Literal maps are folded into the generated code, so a lookup costs one map probe
per row and never a join or a shuffle.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Carrier code -> carrier name for the 21 carriers named in reports.
AIRLINE_NAMES = {
    "AA": "American Airlines",
    "AS": "Alaska Airlines",
    "B6": "JetBlue Airways",
    "DL": "Delta Air Lines",
    "F9": "Frontier Airlines",
    "G4": "Allegiant Air",
    "HA": "Hawaiian Airlines",
    "NK": "Spirit Airlines",
    "UA": "United Airlines",
    "WN": "Southwest Airlines",
    "9E": "Endeavor Air",
    "C5": "CommutAir",
    "G7": "GoJet Airlines",
    "MQ": "Envoy Air",
    "OH": "PSA Airlines",
    "OO": "SkyWest Airlines",
    "PT": "Piedmont Airlines",
    "QX": "Horizon Air",
    "YV": "Mesa Airlines",
    "YX": "Republic Airways",
    "ZW": "Air Wisconsin",
}

UNKNOWN_AIRLINE = "Unknown Airline"

# US census regions by state code; the four territories form "Other".
STATE_REGIONS = {
    "Northeast": ["CT", "ME", "MA", "NH", "RI", "VT", "NJ", "NY", "PA"],
    "Midwest": ["IL", "IN", "MI", "OH", "WI", "IA", "KS", "MN", "MO", "NE", "ND", "SD"],
    "South": ["DE", "FL", "GA", "MD", "NC", "SC", "VA", "DC", "WV", "AL", "KY", "MS",
              "TN", "AR", "LA", "OK", "TX"],
    "West": ["AZ", "CO", "ID", "MT", "NV", "NM", "UT", "WY", "AK", "CA", "HI", "OR", "WA"],
    "Other": ["PR", "VI", "GU", "TT"],
}


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def airline_name(code: Column) -> Column:
    """Carrier name for an exact code match, else 'Unknown Airline' (NULL included)."""
    return F.coalesce(_literal_map(AIRLINE_NAMES)[code], F.lit(UNKNOWN_AIRLINE))


def airline_label(code: Column) -> Column:
    """'code - name'; a NULL code yields just the name."""
    return F.concat_ws(" - ", code, airline_name(code))


def region(state: Column) -> Column:
    """Census region of a state code; anything unmapped or NULL is 'Unknown'."""
    flat = {s: r for r, states in STATE_REGIONS.items() for s in states}
    return F.coalesce(_literal_map(flat)[state], F.lit("Unknown"))
