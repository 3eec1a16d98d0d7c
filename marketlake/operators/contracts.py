"""Schema contracts: drift reports and typed enforcement with quarantine reasons.

Enforcement never drops a row. Each row gets ``problems``, an array of reasons in column
order ('<column>:cast' for a value that does not convert or converts with loss,
'<column>:null' for a NULL in a required column), and ``accepted`` when there are none.
Callers split accepted and rejected rows with two filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.rules import to_utc
from marketlake.functions.timeutil import parse_date, parse_utc_timestamp

# Schemas the ingest job declares for the raw extracts (name, type, nullable).
DECLARED_USERS = T.StructType([
    T.StructField("user_id", T.IntegerType(), False),
    T.StructField("user_type", T.StringType(), False),
    T.StructField("registration_date", T.DateType(), False),
    T.StructField("email_verified", T.StringType(), False),
    T.StructField("location", T.StringType(), True),
    T.StructField("last_login", T.TimestampType(), False),
])

DECLARED_LISTINGS = T.StructType([
    T.StructField("listing_id", T.IntegerType(), False),
    T.StructField("vehicle_id", T.StringType(), False),
    T.StructField("seller_id", T.StringType(), False),
    T.StructField("make", T.StringType(), False),
    T.StructField("model", T.StringType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("price", T.IntegerType(), False),
    T.StructField("category", T.StringType(), False),
    T.StructField("is_used", T.StringType(), False),
    T.StructField("listing_date", T.DateType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("location", T.StringType(), True),
    T.StructField("mileage", T.IntegerType(), True),
    T.StructField("condition", T.StringType(), True),
    T.StructField("is_featured", T.StringType(), True),
    T.StructField("seller_type", T.StringType(), True),
])

# Layout of last_login in the user extracts: seconds, optionally with microseconds.
LOGIN_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
USER_REQUIRED = ("user_id", "user_type", "registration_date", "email_verified", "extracted_at")
LISTING_REQUIRED = ("listing_id", "vehicle_id", "seller_id", "make", "model", "year", "price",
                    "category", "is_used", "listing_date", "status")

DRIFT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("actual_type", T.StringType()),
    T.StructField("expected_nullable", T.BooleanType()),
    T.StructField("actual_nullable", T.BooleanType()),
    T.StructField("expected_position", T.IntegerType()),
    T.StructField("actual_position", T.IntegerType()),
    T.StructField("status", T.StringType()),
])


def drift_rows(table_name: str, actual: T.StructType, expected: T.StructType) -> list[tuple]:
    """One report row per column name in either schema; the first matching status wins."""
    exp = {f.name: (i + 1, f) for i, f in enumerate(expected.fields)}
    act = {f.name: (i + 1, f) for i, f in enumerate(actual.fields)}
    names = [f.name for f in expected.fields] + [f.name for f in actual.fields if f.name not in exp]
    rows = []
    for name in names:
        e, a = exp.get(name), act.get(name)
        if a is None:
            status = "missing"
        elif e is None:
            status = "extra"
        elif e[1].dataType.simpleString() != a[1].dataType.simpleString():
            status = "type"
        elif e[1].nullable != a[1].nullable:
            status = "nullability"
        elif e[0] != a[0]:
            status = "position"
        else:
            status = "ok"
        rows.append((
            table_name, name,
            e[1].dataType.simpleString() if e else None,
            a[1].dataType.simpleString() if a else None,
            e[1].nullable if e else None,
            a[1].nullable if a else None,
            e[0] if e else None,
            a[0] if a else None,
            status,
        ))
    return rows


def schema_drift(spark: SparkSession, table_name: str, df: DataFrame, expected: T.StructType) -> DataFrame:
    """Schema drift report of a DataFrame against a declared schema. Reads only metadata."""
    return spark.createDataFrame(drift_rows(table_name, df.schema, expected), DRIFT_SCHEMA)


def _problems(checks: list[Column]) -> Column:
    return F.array_compact(F.array(*checks)).cast("array<string>")


def _cast_problem(name: str, raw: Column, typed: Column, lossy: Column | None = None) -> Column:
    failed = raw.isNotNull() & typed.isNull()
    if lossy is not None:
        failed = failed | (raw.isNotNull() & typed.isNotNull() & lossy)
    return F.when(failed, F.lit(f"{name}:cast"))


def _null_problem(name: str, raw: Column) -> Column:
    return F.when(raw.isNull(), F.lit(f"{name}:null"))


def enforce_users(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Force raw user rows into the canonical types.

    registration_date becomes a date from 'yyyy-MM-dd' only; last_login an instant from the wall-clock time of ``zone`` in the
    layout 'yyyy-MM-dd HH:mm:ss', optionally with the fraction of a second the extracts deliver.
    Text is not trimmed, so padded text fails to convert. A failed conversion in a required
    column reports only the ':cast' reason.
    """
    typed = {
        "registration_date": parse_date(F.col("registration_date")),
        "last_login": to_utc(parse_utc_timestamp(F.col("last_login"), LOGIN_FORMAT), zone),
    }
    checks = []
    for name in raw.columns:
        col = F.col(name)
        if name in typed:
            checks.append(_cast_problem(name, col, typed[name]))
            if name in USER_REQUIRED:
                checks.append(_null_problem(name, col))
        elif name in USER_REQUIRED:
            checks.append(_null_problem(name, col))
    # Problems are judged on the raw values, so they are computed before the typed columns
    # replace them.
    out = raw.withColumn("problems", _problems(checks))
    out = out.withColumns({k: v for k, v in typed.items() if k in raw.columns})
    return out.withColumn("accepted", F.size("problems") == 0)


def enforce_listings(raw: DataFrame) -> DataFrame:
    """Force raw listing rows into the canonical types.

    year and mileage become int (out of range is a failed cast); price becomes decimal(12,2)
    from the double, lossy when it has more than two decimals or is NaN or infinite;
    listing_date becomes a date from 'yyyy-MM-dd' only.
    """
    price = F.col("price")
    price_dec = price.try_cast("decimal(12,2)")
    price_lossy = F.isnan(price) | (F.abs(price) == F.lit(float("inf"))) | (price_dec.cast("double") != price)
    typed = {
        "year": (F.col("year").try_cast("int"), None),
        "mileage": (F.col("mileage").try_cast("int"), None),
        "price": (F.when(~price_lossy, price_dec), price_lossy),
        "listing_date": (parse_date(F.col("listing_date")), None),
    }
    checks = []
    for name in raw.columns:
        col = F.col(name)
        if name in typed:
            value, lossy = typed[name]
            checks.append(_cast_problem(name, col, value, lossy))
            if name in LISTING_REQUIRED:
                checks.append(_null_problem(name, col))
        elif name in LISTING_REQUIRED:
            checks.append(_null_problem(name, col))
    out = raw.withColumn("problems", _problems(checks))
    out = out.withColumns({k: v[0] for k, v in typed.items() if k in raw.columns})
    return out.withColumn("accepted", F.size("problems") == 0)


def write_typed(enforced: DataFrame, folder: str) -> int:
    """Write typed rows once, in ``accepted=true`` (the typed table) and ``accepted=false``
    (the quarantine, with reasons) directories, so both come from a single pass."""
    from marketlake.sources.sinks import write_counted

    # No shuffle on the flag: each task writes at most one file to either directory.
    return write_counted(enforced, folder, "errorifexists", ["accepted"])


def read_typed(spark: SparkSession, folder: str, accepted: bool = True) -> DataFrame:
    """Accepted rows (typed table) or rejected rows (quarantine) of a typed folder."""
    rows = read_typed_all(spark, folder).filter(F.col("accepted") == F.lit(accepted))
    return rows.drop("problems", "accepted") if accepted else rows


def read_typed_all(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of a typed folder; the directory value of ``accepted`` is read back as a boolean."""
    rows = spark.read.parquet(folder)
    return rows.withColumn("accepted", F.col("accepted").cast("boolean"))


def accepted_rows(enforced: DataFrame) -> DataFrame:
    return enforced.filter(F.col("accepted")).drop("problems", "accepted")


def rejected_rows(enforced: DataFrame) -> DataFrame:
    return enforced.filter(~F.col("accepted"))
