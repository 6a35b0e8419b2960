"""Raw input schemas, warehouse table schemas and the declared relationships.

Raw schemas are declared so that every scan skips inference and keeps its
types stable across files.  Warehouse schemas drive DDL generation, column
conforming before loads and the integrity checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(), "double": T.DoubleType(), "float": T.FloatType(), "int": T.IntegerType(),
    "bigint": T.LongType(), "date": T.DateType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(),
}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type"`` (simple types only, all nullable)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Raw inputs, as the load jobs receive them.
ARRIVAL_RECORDS = _schema(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, "
    "i94port string, arrdate double, i94mode double, i94addr string, depdate double, "
    "i94bir double, i94visa double, count double, dtadfile string, visapost string, "
    "occup string, entdepa string, entdepd string, entdepu string, matflag string, "
    "biryear double, dtaddto string, gender string, insnum string, airline string, "
    "admnum double, fltno string, visatype string"
)

CITY_DEMOGRAPHICS = _schema(
    "city string, state string, median_age double, male_population bigint, "
    "female_population bigint, total_population bigint, number_veterans bigint, "
    "foreign_born bigint, average_household_size double, state_code string, "
    "race string, count bigint"
)

AIRPORT_CODES = _schema(
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

CITY_TEMPERATURES = _schema(
    "date string, AverageTemperature float, AverageTemperatureUncertainty float, "
    "City string, Country string, Latitude string, Longitude string"
)

# Headerless per-country temperature files hold the first six columns in this order.
TEMPERATURE_PARTITION = _schema(
    "date string, AverageTemperature float, AverageTemperatureUncertainty float, "
    "City string, Latitude string, Longitude string"
)

LABEL_SHEETS = _schema("sheet string, code string, label string")

FORMAT_LINES = _schema("file string, line_no int, text string")

RAW_TABLES: dict[str, T.StructType] = {
    "arrival_records": ARRIVAL_RECORDS,
    "city_demographics": CITY_DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
    "city_temperatures": CITY_TEMPERATURES,
    "label_sheets": LABEL_SHEETS,
    "format_lines": FORMAT_LINES,
}

# Cleaned layouts, which are also the warehouse tables without their surrogate id.
IMMIGRATION = _schema(
    "cicid bigint, arrival_year int, arrival_month int, citizenship_code int, "
    "residence_code int, port_code string, arrival_date date, arrival_mode int, "
    "addr_code string, departure_date date, age int, visa_type int, count double, "
    "log_date date, arrival_flag string, departure_flag string, match_flag string, "
    "birth_year int, date_allowed_stay date, gender string, airline string, "
    "admision_num bigint, flight_num string, visatype string"
)

DEMOGRAPHIC = _schema(
    "city string, state string, median_age double, male_population int, "
    "female_population int, total_population int, number_veterans int, "
    "foreign_born int, average_household_size double, state_code string, "
    "race string, count int"
)

AIRPORT_CODE = _schema(
    "identifier string, ship_type string, name string, elevation_ft double, "
    "country string, state string, municipality string, gps_code string, "
    "local_code string, coordinates string"
)

GLOBAL_TEMPERATURE = _schema(
    "date date, avg double, avg_uncertainty double, city string, country string, "
    "latitude string, longitude string"
)

ADDRESS_CODE = _schema("code_id string, state string")
PORT_CODE = _schema("code_id string, port string")
COUNTRY_RESIDENCE_CODE = _schema("code_id int, country string")
FLIGHT_MODE = _schema("id int, mode string")
VISATYPE = _schema("id int, v_type string")
FLAG_MEANING = _schema("id string, description string")


@dataclass(frozen=True)
class WarehouseTable:
    """A warehouse table: its columns, its natural key, whether it carries a surrogate id,
    the columns its files are partitioned by (none for an unpartitioned table) and whether
    ids follow the key order (otherwise the order rows are loaded in, which needs no shuffle)."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    surrogate_id: bool
    partition_by: tuple[str, ...] = ()
    ids_in_key_order: bool = True


# One row per load of a single table.
LOAD_LOG = WarehouseTable("load_log", _schema(
    "load_id string, table_name string, finished timestamp, rows_read bigint, rows_written bigint, error string"), (), False)

# One row per delivery of arrival records.
DELIVERY_LOG = WarehouseTable("delivery_log", _schema(
    "delivery int, month date, rows_read bigint, missing_key bigint, added bigint, replaced bigint, superseded bigint, "
    "table_rows bigint"), ("delivery",), False)

# Creation order of the ten warehouse tables.
WAREHOUSE_TABLES: tuple[WarehouseTable, ...] = (
    # The fact table is numbered in load order: ordering it by cicid would range-shuffle every row.
    WarehouseTable("immigration", IMMIGRATION, ("cicid",), True, ids_in_key_order=False),
    WarehouseTable("address_code", ADDRESS_CODE, ("code_id",), True),
    WarehouseTable("port_code", PORT_CODE, ("code_id",), True),
    WarehouseTable("country_residence_code", COUNTRY_RESIDENCE_CODE, ("code_id",), True),
    WarehouseTable("flight_mode", FLIGHT_MODE, ("id",), False),
    WarehouseTable("visatype", VISATYPE, ("id",), False),
    WarehouseTable("flag_meaning", FLAG_MEANING, ("id",), False),
    WarehouseTable("demographic", DEMOGRAPHIC, (), True),
    WarehouseTable("airport_code", AIRPORT_CODE, ("identifier",), True),
    WarehouseTable("global_temperature", GLOBAL_TEMPERATURE, (), True),
)

WAREHOUSE_BY_NAME = {t.name: t for t in WAREHOUSE_TABLES}

# Label sheets of the code workbook and the label table each one fills.
LABEL_SHEET_TABLES: dict[str, str] = {
    "I94CIT & I94RES": "country_residence_code",
    "I94PORT": "port_code",
    "I94MODE": "flight_mode",
    "I94ADDR": "address_code",
    "I94VISA": "visatype",
    "Flags Meaning": "flag_meaning",
}

# Label tables whose codes are whole numbers.
NUMERIC_LABEL_TABLES = frozenset({"country_residence_code", "flight_mode", "visatype"})

# Format blocks of the SAS format source and the label table each one describes.
FORMAT_BLOCK_TABLES: dict[str, str] = {
    "i94cntyl": "country_residence_code",
    "$i94prtl": "port_code",
    "i94model": "flight_mode",
    "i94addrl": "address_code",
    "i94visa": "visatype",
    "$flagl": "flag_meaning",
}


@dataclass(frozen=True)
class Relationship:
    """A declared foreign key of the warehouse, child column to parent column."""

    number: int
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The twelve declared foreign keys; parents of 10-12 are not unique.
RELATIONSHIPS: tuple[Relationship, ...] = (
    Relationship(1, "immigration", "addr_code", "address_code", "code_id"),
    Relationship(2, "immigration", "port_code", "port_code", "code_id"),
    Relationship(3, "immigration", "citizenship_code", "country_residence_code", "code_id"),
    Relationship(4, "immigration", "residence_code", "country_residence_code", "code_id"),
    Relationship(5, "immigration", "arrival_mode", "flight_mode", "id"),
    Relationship(6, "immigration", "visa_type", "visatype", "id"),
    Relationship(7, "immigration", "arrival_flag", "flag_meaning", "id"),
    Relationship(8, "immigration", "departure_flag", "flag_meaning", "id"),
    Relationship(9, "immigration", "match_flag", "flag_meaning", "id"),
    Relationship(10, "immigration", "addr_code", "demographic", "state_code"),
    Relationship(11, "immigration", "addr_code", "airport_code", "state"),
    Relationship(12, "demographic", "city", "global_temperature", "city"),
)

# One row per city and state that any of demographics, airports and temperatures knows.
PLACE = T.StructType([
    T.StructField("state_code", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("total_population", T.IntegerType()), T.StructField("airports", T.LongType()),
    T.StructField("series", T.LongType()), T.StructField("avg_temperature", T.DoubleType())])

# Arrival records as published: how many fit a description, and how many of its traits were compared.
ARRIVAL_RELEASE = T.StructType([
    T.StructField("traits", T.IntegerType()), T.StructField("visa_type", T.IntegerType()),
    T.StructField("arrival_year", T.IntegerType()), T.StructField("arrival_month", T.IntegerType()),
    T.StructField("residence_code", T.IntegerType()), T.StructField("addr_code", T.StringType()),
    T.StructField("gender", T.StringType()), T.StructField("age_band", T.IntegerType()),
    T.StructField("port_code", T.StringType()), T.StructField("records", T.LongType())])
