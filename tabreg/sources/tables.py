"""Declared schemas and readers for the sale-record tables, plus table writers.

Every read declares its schema instead of inferring it, so a field that is missing from the
files is an error rather than a silent column of nulls, and types never drift between stages.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

# The 82 fields of a raw sale record, in source order.
SALE_FIELDS_DDL = """
order_no BIGINT, pid BIGINT, ms_subclass INT, ms_zoning STRING, lot_frontage INT,
lot_area INT, street STRING, alley STRING, lot_shape STRING, land_contour STRING,
utilities STRING, lot_config STRING, land_slope STRING, neighborhood STRING,
condition_1 STRING, condition_2 STRING, bldg_type STRING, house_style STRING,
overall_qual INT, overall_cond INT, year_built INT, year_remod_add INT, roof_style STRING,
roof_matl STRING, exterior_1st STRING, exterior_2nd STRING, mas_vnr_type STRING,
mas_vnr_area INT, exter_qual STRING, exter_cond STRING, foundation STRING, bsmt_qual STRING,
bsmt_cond STRING, bsmt_exposure STRING, bsmtfin_type_1 STRING, bsmtfin_type_2 STRING,
bsmtfin_sf_1 INT, bsmtfin_sf_2 INT, bsmt_unf_sf INT, total_bsmt_sf INT, heating STRING,
heating_qc STRING, central_air STRING, electrical STRING, first_flr_sf INT,
second_flr_sf INT, low_qual_fin_sf INT, gr_liv_area INT, bsmt_full_bath INT,
bsmt_half_bath INT, full_bath INT, half_bath INT, bedroom_abvgr INT, kitchen_abvgr INT,
kitchen_qual STRING, totrms_abvgrd INT, functional STRING, fireplaces INT,
fireplace_qu STRING, garage_type STRING, garage_yr_blt INT, garage_finish STRING,
garage_cars INT, garage_area INT, garage_qual STRING, garage_cond STRING,
paved_drive STRING, wood_deck_sf INT, open_porch_sf INT, enclosed_porch INT,
three_ssn_porch INT, screen_porch INT, pool_area INT, pool_qc STRING, fence STRING,
misc_feature STRING, misc_val INT, mo_sold INT, yr_sold INT, sale_type STRING,
sale_condition STRING, sale_price BIGINT
"""

_TYPES = {"BIGINT": T.LongType(), "INT": T.IntegerType(), "STRING": T.StringType(),
          "DOUBLE": T.DoubleType(), "TIMESTAMP": T.TimestampType()}


def schema_of(ddl: str) -> T.StructType:
    """StructType of a flat 'name TYPE, ...' list (usable before any session exists)."""
    fields = []
    for part in ddl.replace("\n", " ").split(","):
        name, typ = part.split()
        fields.append(T.StructField(name, _TYPES[typ.upper()], True))
    return T.StructType(fields)


SALE_SCHEMA: T.StructType = schema_of(SALE_FIELDS_DDL)
SALE_FIELDS: list[str] = SALE_SCHEMA.fieldNames()
TEXT_FIELDS: list[str] = [f.name for f in SALE_SCHEMA if isinstance(f.dataType, T.StringType)]

LISTING_SCHEMA = schema_of(
    "record_id BIGINT, batch_day INT, listed_at TIMESTAMP, received_at TIMESTAMP, "
    + SALE_FIELDS_DDL
)
PROBE_SCHEMA = schema_of(
    "probe_set STRING, segment STRING, pair_no INT, role STRING, " + SALE_FIELDS_DDL
)
PREDICTION_SCHEMA = schema_of(
    "model_name STRING, order_no BIGINT, predicted DOUBLE, lower DOUBLE, upper DOUBLE, "
    "actual_price BIGINT, scored_at TIMESTAMP"
)
SCENARIO_SCHEMA = schema_of(
    "scenario_id INT, scenario_name STRING, column_name STRING, new_value STRING"
)
SWEEP_SCHEMA = schema_of(
    "sweep_id INT, sweep_name STRING, column_name STRING, low_value DOUBLE, "
    "high_value DOUBLE, steps INT"
)

SCHEMAS: dict[str, T.StructType] = {
    "home_sales": SALE_SCHEMA,
    "listing_feed": LISTING_SCHEMA,
    "probe_houses": PROBE_SCHEMA,
    "price_predictions": PREDICTION_SCHEMA,
    "scenarios": SCENARIO_SCHEMA,
    "sweeps": SWEEP_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def check_fields(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared field is absent from the stored table."""
    have = set(actual.fieldNames())
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{what} lacks declared fields: {missing}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema; the footer is checked first (a schema-only read)."""
    check_fields(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the named tables from a folder of `<name>.parquet` files."""
    return read_declared(spark, table_path(base_dir, name), SCHEMAS[name])


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType,
                      tokens: list[str]) -> DataFrame:
    """Read a header CSV export with a declared schema.

    Every field is read as text (whitespace kept), text equal to a missing-value token
    becomes null, and the rest is cast to the declared type with `try_cast`, so a bad
    number becomes null instead of failing the job. A declared field absent from the
    header is an error.
    """
    text = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).option("inferSchema", False)
            .option("nullValue", None).csv(path))
    check_fields(text.schema, schema, path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        v = F.when(c.isin(tokens), F.lit(None).cast("string")).otherwise(c)
        cols.append((v if isinstance(f.dataType, T.StringType) else v.try_cast(f.dataType))
                    .alias(f.name))
    return text.select(*cols)


def conform_schema(df: DataFrame, template: T.StructType) -> DataFrame:
    """Project `df` onto the template's columns, order and types; fail if one is absent."""
    check_fields(df.schema, template, "input")
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in template.fields:
        c = F.col(f"`{f.name}`")
        cols.append(c if types[f.name] == f.dataType else c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_drift(batch: T.StructType, reference: T.StructType) -> list[tuple[str, str, str]]:
    """Names present in exactly one schema: (name, 'missing' | 'extra', type name)."""
    ref = {f.name: f.dataType for f in reference.fields}
    got = {f.name: f.dataType for f in batch.fields}
    rows = [(n, "missing", t.simpleString()) for n, t in ref.items() if n not in got]
    rows += [(n, "extra", t.simpleString()) for n, t in got.items() if n not in ref]
    return rows


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Overwrite a table. CSV keeps leading and trailing spaces of text values."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = (writer.option("header", True)
                  .option("ignoreLeadingWhiteSpace", False)
                  .option("ignoreTrailingWhiteSpace", False))
        writer.csv(path)
    else:
        writer.parquet(path)


def read_optional(spark: SparkSession, path: str, schema: T.StructType | None = None
                  ) -> DataFrame | None:
    """Read a stored table, or return None when it does not exist."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        df = reader.parquet(path)
        df.schema  # resolve now so a missing path surfaces here
        return df
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
