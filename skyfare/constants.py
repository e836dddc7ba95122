"""Fixed values the jobs rely on: carrier groups, hub airports, classes, series ids."""

from __future__ import annotations

# Low-cost carriers flagged by ``is_lcc`` in the product table.
LCC_CARRIERS = ("WN", "NK", "F9", "G4", "SY", "B6")
# Legacy network carriers flagged by ``is_legacy``.
LEGACY_CARRIERS = ("UA", "AA", "DL", "AS")
# Carriers with their own indicator column (is_ua, is_aa, is_dl, is_wn).
SINGLE_CARRIER_FLAGS = ("UA", "AA", "DL", "WN")
# The two merging carriers whose market overlap the panel screens for.
MERGING_CARRIERS = ("UA", "AA")

# Curated hub airports of the major US carriers (carrier -> IATA codes), 47 pairs.
HUB_AIRPORTS = {
    "UA": ["ORD", "IAH", "DEN", "SFO", "EWR", "LAX", "IAD"],
    "AA": ["DFW", "ORD", "MIA", "CLT", "PHL", "PHX", "LAX", "JFK", "BOS"],
    "DL": ["ATL", "DTW", "MSP", "SLC", "SEA", "JFK", "LAX", "BOS"],
    "WN": ["DAL", "HOU", "MDW", "BWI", "PHX", "LAS", "DEN", "OAK"],
    "AS": ["SEA", "PDX", "SFO", "LAX", "ANC"],
    "B6": ["JFK", "BOS", "FLL", "LGB", "SJC"],
    "NK": ["FLL", "MCO", "LAS", "DTW", "ORD"],
}

# Service classes the panel keeps from segment traffic (scheduled passenger and cargo).
PANEL_SERVICE_CLASSES = ("F", "G")
# Service classes the landing jobs keep from segment and market traffic.
LANDING_SERVICE_CLASSES = ("F", "G", "L", "Y", "C", "J", "K")

# Countries whose airports count as domestic: the panel keeps US only,
# the landing filter (off by default) also admits Puerto Rico and the Virgin Islands.
PANEL_DOMESTIC = ("US",)
LANDING_DOMESTIC = ("US", "PR", "VI")

# Fare band kept by the panel, dollars, both ends inclusive.
FARE_LOW = 20.0
FARE_HIGH = 5000.0

# Dated price text files: a file-name fragment and the series it holds.
ENERGY_SERIES = {"jet_fuel": "WJFUELUSGULF", "brent": "DCOILBRENTEU"}
JET_FUEL_SERIES = "WJFUELUSGULF"
CPI_DATED_FILE = "cpi_all_items"
CPI_FLAT_FILE = "cpi_flat"
# Flat CPI file series and the column each becomes.
CPI_FLAT_SERIES = {
    "CUUR0000SA0": "CPI_ALL_ITEMS",
    "CUSR0000SA0": "CPI_ALL_ITEMS_SA",
    "CUSR0000SETG01": "CPI_AIR_TRANSPORT",
}

# Census area levels: landing keeps metro and micro areas, the panel metro areas only.
LANDING_AREA_LEVELS = ("Metropolitan Statistical Area", "Micropolitan Statistical Area")
PANEL_AREA_LEVELS = ("M1", "Metropolitan Statistical Area")
# Population releases: years before this one come from the pre-census release.
POPULATION_SPLIT_YEAR = 2020
PRE_CENSUS_VINTAGE = 2019

# Divisors that turn departures into weekly frequencies.
WEEKS_PER_QUARTER = 13.0
WEEKS_PER_MONTH = 4.33

# Airport registry types that the panel keeps.
PANEL_AIRPORT_TYPES = ("large_airport", "medium_airport")

# Archive payloads start with this local-file-header magic; workbooks below this size are error pages.
ZIP_MAGIC_HEX = "504B0304"
MIN_WORKBOOK_BYTES = 10_000
FIRST_MIB = 1_048_576
