"""Raw inputs: landed tables and the landing of delivered text and CSV files."""

from wayline.sources.landing import land_csv, land_text, read_landed
from wayline.sources.tables import FLIGHT_HEADER, FLIGHT_LINE_SCHEMA, TRIP_TEXT_COLUMNS, read_table

__all__ = [
    "FLIGHT_HEADER",
    "FLIGHT_LINE_SCHEMA",
    "TRIP_TEXT_COLUMNS",
    "land_csv",
    "land_text",
    "read_landed",
    "read_table",
]
