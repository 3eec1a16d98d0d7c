"""Silver layer: cleansed user history (type 2) and the current cleansed listing table.

Order of work for users: type the raw rows (quarantine what fails), keep one observation per
user and extract, clean, version, then derive the ages and status. Cleaning before
versioning means formatting noise never opens a version; deriving after versioning means
ages are computed for the reporting date, not frozen at load time.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.config import AS_OF, BATCH_SPLIT
from marketlake.functions import rules
from marketlake.functions.timeutil import ts_literal, utc_date
from marketlake.operators.contracts import accepted_rows, enforce_listings, enforce_users, read_typed, write_typed
from marketlake.operators.history import build_versions, current_rows, merge_versions, surrogate_key
from marketlake.operators.quality import latest_per_key
from marketlake.sources.sinks import write_counted, write_partitioned
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

USER_TRACKED = ["email", "phone_number", "first_name", "last_name"]
USER_CORE = ["user_id", "user_type", "registration_date", "email_verified", "location", "last_login",
             "email", "phone_number", "first_name", "last_name", "state", "country", "extracted_at"]
USER_HISTORY_COLUMNS = ["surrogate_key"] + USER_CORE + [
    "valid_from", "valid_to", "is_current", "row_num", "account_age_days", "created_year",
    "created_month", "created_day", "full_name", "user_status"]
LISTING_COLUMNS = ["listing_id", "vehicle_id", "seller_id", "user_id", "make", "model", "year", "price",
                   "category", "is_used", "listing_date", "listing_status", "is_active", "city", "mileage",
                   "condition", "is_featured", "seller_type", "zip_code", "state", "extracted_at",
                   "listing_title", "price_category", "listing_age_days"]


# --- users ----------------------------------------------------------------------------------

def user_observations(user_dumps: DataFrame) -> DataFrame:
    """Accepted, cleaned user rows, one per (user_id, extracted_at).

    Within an extract the row with the greatest last_login wins (NULL lowest), then the row
    with the smallest other columns in table order, NULL first.
    """
    return observations_from_typed(accepted_rows(enforce_users(user_dumps)))


def observations_from_typed(typed: DataFrame) -> DataFrame:
    """One cleaned observation per (user_id, extracted_at) from accepted, typed user rows."""
    return clean_users(latest_per_key(typed.select(*USER_CORE), ["user_id", "extracted_at"], [_newest("last_login")]))


def _newest(column: str) -> Column:
    """Sorts the greatest timestamp first and NULL last."""
    return F.coalesce(-F.unix_micros(column), F.lit(2**63 - 1))


def clean_users(typed: DataFrame) -> DataFrame:
    """Typed user rows with clean contact details and first names."""
    return typed.withColumns({
        "email": rules.clean_email("email"),
        "phone_number": rules.clean_phone("phone_number"),
        "first_name": rules.default_first_name("first_name"),
    })


def enrich_users(history: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Derived user columns and the surrogate key, in the silver column order."""
    return derive_users(history, as_of).withColumn("surrogate_key", surrogate_key("user_id")).select(*USER_HISTORY_COLUMNS)


def derive_users(users: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add ages, date parts, full name and status to clean user rows."""
    age = rules.days_between(as_of, "registration_date")
    out = users.withColumns({
        "account_age_days": age,
        "created_year": F.year("registration_date"),
        "created_month": F.month("registration_date"),
        "created_day": F.dayofmonth("registration_date"),
        "full_name": rules.full_name("first_name", "last_name"),
    })
    return out.withColumn("user_status", rules.user_status("account_age_days", utc_date("last_login"), as_of))


def users_history(user_dumps: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Cleansed, enriched type 2 user history built from all given extracts."""
    versions = build_versions(user_observations(user_dumps), "user_id", "extracted_at", USER_TRACKED)
    return enrich_users(versions, as_of)


def history_from_typed(typed: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Type 2 user history from accepted, typed user rows."""
    versions = build_versions(observations_from_typed(typed), "user_id", "extracted_at", USER_TRACKED)
    return enrich_users(versions, as_of)


def current_users(user_dumps: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """The current version of every user."""
    return current_rows(users_history(user_dumps, as_of))


def latest_users(user_dumps: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Every user's latest observation, cleansed and with ages and status.

    These are the values of the current version, from one aggregate instead of the whole history.
    What only versions have (key, validity, number) is missing.
    """
    typed = accepted_rows(enforce_users(user_dumps)).select(*USER_CORE)
    latest = latest_per_key(typed, ["user_id"], [_newest("extracted_at"), _newest("last_login")])
    return derive_users(clean_users(latest), as_of)


def merge_users(history: DataFrame, batch_dumps: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Apply a batch of raw user extracts to stored (enriched) history."""
    return merge_typed_users(history, accepted_rows(enforce_users(batch_dumps)), as_of)


def merge_typed_users(history: DataFrame, typed_batch: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Apply a batch of accepted, typed user rows to stored (enriched) history."""
    core = history.select(*USER_CORE, "valid_from", "valid_to", "is_current", "row_num")
    merged = merge_versions(core, observations_from_typed(typed_batch), "user_id", "extracted_at", USER_TRACKED)
    return enrich_users(merged, as_of)


def before_split(df: DataFrame, split: datetime = BATCH_SPLIT) -> DataFrame:
    return df.filter(F.col("extracted_at") < ts_literal(split))


def from_split(df: DataFrame, split: datetime = BATCH_SPLIT) -> DataFrame:
    return df.filter(F.col("extracted_at") >= ts_literal(split))


def write_user_snapshot(spark: SparkSession, history: DataFrame, folder: str | None = None) -> str:
    """Write a history snapshot to a new folder, partitioned by registration year and month."""
    folder = folder or new_folder(spark, "silver/users")
    write_partitioned(history, folder, ["created_year", "created_month"])
    return folder


def read_user_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(folder)
    return df.select(*[F.col(c).cast("int").alias(c) if c in ("created_year", "created_month") else F.col(c)
                       for c in USER_HISTORY_COLUMNS])


def silver_users_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild user history from all raw extracts; quarantine failures; write a new snapshot."""
    raw = read_table(spark, tables_dir, "user_dumps")
    typed = new_folder(spark, "typed/user_dumps")
    write_typed(enforce_users(raw), typed)
    folder = write_user_snapshot(spark, history_from_typed(read_typed(spark, typed)))
    return read_user_snapshot(spark, folder)


def silver_users_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store history of the extracts before the split date, then merge the later batch into it.

    The merged history goes to a new snapshot folder; the stored one is only read.
    """
    raw = read_table(spark, tables_dir, "user_dumps")
    stored_folder = write_user_snapshot(spark, users_history(before_split(raw)))
    stored = read_user_snapshot(spark, stored_folder)
    merged_folder = write_user_snapshot(spark, merge_users(stored, from_split(raw)))
    return read_user_snapshot(spark, merged_folder)


def changed_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users of the new batch whose tracked contact details differ from their current version."""
    raw = read_table(spark, tables_dir, "user_dumps")
    current = current_users(before_split(raw)).select("user_id", *USER_TRACKED)
    batch = user_observations(from_split(raw))
    earliest = latest_per_key(batch.select("user_id", "extracted_at", *USER_TRACKED), ["user_id"],
                              [F.col("extracted_at")])
    old = current.select("user_id", *[F.col(c).alias(f"old_{c}") for c in USER_TRACKED])
    pairs = earliest.join(old, "user_id", "inner")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"old_{c}")), F.lit(c)) for c in USER_TRACKED]))
    return (pairs.withColumn("changed_columns", changed)
            .filter(F.size("changed_columns") > 0)
            .select("user_id", F.col("extracted_at").alias("batch_extracted_at"), "changed_columns",
                    "old_email", F.col("email").alias("new_email")))


# --- listings -------------------------------------------------------------------------------

def listings_current(listing_dumps: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """One row per listing: its accepted extract row with the greatest extracted_at.

    Ties go to the smallest other columns in table order, NULL first.
    """
    return latest_listings(accepted_rows(enforce_listings(listing_dumps)), as_of)


def latest_typed_listings(typed: DataFrame) -> DataFrame:
    """The latest accepted, typed row per listing.

    Taking the latest is associative, so the latest rows of earlier batches united with a
    new batch's rows give the same result as all batches together.
    """
    typed = typed.select(*[c for c in typed.columns if c not in ("problems", "accepted")])
    return latest_per_key(typed, ["listing_id"], [-F.unix_micros("extracted_at")])


def latest_listings(typed: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """The current listing table from accepted, typed listing rows."""
    return derive_listings(latest_typed_listings(typed), as_of)


def derive_listings(latest: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Derived listing columns over one latest typed row per listing."""
    status = rules.normalise_status("status")
    out = latest.withColumns({
        "user_id": rules.seller_user_id("seller_id"),
        "listing_status": status,
        "is_active": status == F.lit("active"),
        "city": F.col("location"),
        "listing_title": rules.listing_title("year", "make", "model"),
        "price_category": rules.price_category("price"),
        "listing_age_days": rules.days_between(as_of, "listing_date"),
    })
    return out.select(*LISTING_COLUMNS)


def silver_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the current listing table; quarantine rows that fail typing; write both."""
    raw = read_table(spark, tables_dir, "listing_dumps")
    typed = new_folder(spark, "typed/listing_dumps")
    write_typed(enforce_listings(raw), typed)
    folder = new_folder(spark, "silver/listings")
    write_counted(latest_listings(read_typed(spark, typed)), folder, "errorifexists")
    return spark.read.parquet(folder).select(*LISTING_COLUMNS)


def status_history(listing_dumps: DataFrame) -> DataFrame:
    """Type 2 history of each listing's normalised status across extracts."""
    obs = (listing_dumps.filter(F.col("status").isNotNull())
           .groupBy("listing_id", "extracted_at")
           .agg(F.min(rules.normalise_status("status")).alias("status")))
    versions = build_versions(obs, "listing_id", "extracted_at", ["status"])
    return versions.select("listing_id", "status", "valid_from", "valid_to", "is_current",
                           F.col("row_num").alias("version"))


def derive_price_history(listing_dumps: DataFrame) -> DataFrame:
    """Asking-price history derived from the daily extracts.

    Per listing and extract the smallest finite price is kept; the first one and every one
    that differs from the previous kept price become observations.
    """
    price = F.col("price")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != F.lit(float("inf")))
    per_extract = (listing_dumps.filter(finite)
                   .groupBy("listing_id", "extracted_at").agg(F.min("price").alias("price")))
    w = Window.partitionBy("listing_id").orderBy("extracted_at")
    prev = F.lag("price").over(w)
    return (per_extract.withColumn("__prev", prev)
            .filter(F.col("__prev").isNull() | (F.col("__prev") != F.col("price")))
            .select("listing_id", F.col("extracted_at").alias("changed_at"),
                    F.round(F.col("price"), 2).cast("decimal(12,2)").alias("price")))


def pricing_history_from_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derive and write the price history of every listing; return it read back."""
    folder = new_folder(spark, "silver/pricing_history")
    write_counted(derive_price_history(read_table(spark, tables_dir, "listing_dumps")), folder, "errorifexists")
    return spark.read.parquet(folder)


def listing_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return status_history(read_table(spark, tables_dir, "listing_dumps"))



# --- reference SQL (DuckDB) -----------------------------------------------------------------
# Independent statements of the silver tables over the raw extracts, used by the tests.

SILVER_LISTINGS_SQL = """
WITH typed AS (
  SELECT listing_id, vehicle_id, seller_id, make, model,
         TRY_CAST(year AS INTEGER) AS year,
         CASE WHEN NOT isnan(price) AND NOT isinf(price)
               AND CAST(TRY_CAST(price AS DECIMAL(12,2)) AS DOUBLE) = price
              THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price,
         category, is_used,
         CAST(TRY_STRPTIME(listing_date, '%Y-%m-%d') AS DATE) AS listing_date,
         status, location, TRY_CAST(mileage AS INTEGER) AS mileage, condition, is_featured,
         seller_type, zip_code, state, extracted_at,
         mileage AS raw_mileage
  FROM listing_dumps
), accepted AS (
  SELECT * FROM typed
  WHERE listing_id IS NOT NULL AND vehicle_id IS NOT NULL AND seller_id IS NOT NULL AND make IS NOT NULL
    AND model IS NOT NULL AND year IS NOT NULL AND price IS NOT NULL AND category IS NOT NULL
    AND is_used IS NOT NULL AND listing_date IS NOT NULL AND status IS NOT NULL
    AND NOT (raw_mileage IS NOT NULL AND mileage IS NULL)
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listing_id ORDER BY extracted_at DESC,
        vehicle_id NULLS FIRST, seller_id NULLS FIRST, make NULLS FIRST, model NULLS FIRST, year NULLS FIRST,
        price NULLS FIRST, category NULLS FIRST, is_used NULLS FIRST, listing_date NULLS FIRST,
        status NULLS FIRST, location NULLS FIRST, mileage NULLS FIRST, condition NULLS FIRST,
        is_featured NULLS FIRST, seller_type NULLS FIRST, zip_code NULLS FIRST, state NULLS FIRST) AS rn
    FROM accepted) WHERE rn = 1
)
SELECT listing_id, vehicle_id, seller_id,
       CASE WHEN regexp_full_match(seller_id, 'S[0-9]+') THEN TRY_CAST(substr(seller_id, 2) AS BIGINT) END AS user_id,
       make, model, year, price, category, is_used, listing_date,
       lower(trim(status, ' ')) AS listing_status,
       lower(trim(status, ' ')) = 'active' AS is_active,
       location AS city, mileage, condition, is_featured, seller_type, zip_code, state, extracted_at,
       concat_ws(' ', CAST(year AS VARCHAR), make, model) AS listing_title,
       CASE WHEN price < 10000 THEN 'budget' WHEN price < 25000 THEN 'mid'
            WHEN price < 40000 THEN 'premium' ELSE 'luxury' END AS price_category,
       CAST(DATE '2024-07-01' - listing_date AS INTEGER) AS listing_age_days
FROM latest
"""

USER_OBSERVATIONS_SQL = """
WITH typed AS (
  SELECT user_id, user_type, CAST(TRY_STRPTIME(registration_date, '%Y-%m-%d') AS DATE) AS registration_date,
         email_verified, location,
         TRY_STRPTIME(last_login, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) AS last_login,
         email, phone_number, first_name, last_name, state, country, extracted_at,
         last_login AS raw_login
  FROM user_dumps
), accepted AS (
  SELECT * EXCLUDE (raw_login) FROM typed
  WHERE user_id IS NOT NULL AND user_type IS NOT NULL AND registration_date IS NOT NULL
    AND email_verified IS NOT NULL AND extracted_at IS NOT NULL
    AND NOT (raw_login IS NOT NULL AND last_login IS NULL)
), one AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, extracted_at ORDER BY last_login DESC NULLS LAST,
        user_type NULLS FIRST, registration_date NULLS FIRST, email_verified NULLS FIRST, location NULLS FIRST,
        email NULLS FIRST, phone_number NULLS FIRST, first_name NULLS FIRST, last_name NULLS FIRST,
        state NULLS FIRST, country NULLS FIRST) AS rn
    FROM accepted) WHERE rn = 1
)
SELECT user_id, user_type, registration_date, email_verified, location, last_login,
       lower(trim(email, ' ')) AS email,
       regexp_replace(phone_number, '[^0-9+\\-]', '', 'g') AS phone_number,
       CASE WHEN first_name IS NULL OR trim(first_name, ' ') = '' THEN 'Unknown' ELSE trim(first_name, ' ') END
         AS first_name,
       last_name, state, country, extracted_at
FROM one
"""

SILVER_USERS_SQL = f"""
WITH obs AS ({USER_OBSERVATIONS_SQL}),
flagged AS (
  SELECT *, CASE WHEN lag(extracted_at) OVER w IS NULL
                   OR email IS DISTINCT FROM lag(email) OVER w
                   OR phone_number IS DISTINCT FROM lag(phone_number) OVER w
                   OR first_name IS DISTINCT FROM lag(first_name) OVER w
                   OR last_name IS DISTINCT FROM lag(last_name) OVER w THEN 1 ELSE 0 END AS new_run
  FROM obs WINDOW w AS (PARTITION BY user_id ORDER BY extracted_at)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY user_id ORDER BY extracted_at ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
), last_of_run AS (
  SELECT * FROM (
    SELECT *, min(extracted_at) OVER (PARTITION BY user_id, run) AS valid_from,
           row_number() OVER (PARTITION BY user_id, run ORDER BY extracted_at DESC) AS rn
    FROM runs) WHERE rn = 1
), versions AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to FROM last_of_run
)
SELECT md5(CAST(user_id AS VARCHAR) || ':' || CAST(epoch_us(valid_from) AS VARCHAR)) AS surrogate_key,
       user_id, user_type, registration_date, email_verified, location, last_login, email, phone_number,
       first_name, last_name, state, country, extracted_at, valid_from, valid_to,
       valid_to IS NULL AS is_current, CAST(run AS INTEGER) AS row_num,
       CAST(DATE '2024-07-01' - registration_date AS INTEGER) AS account_age_days,
       CAST(year(registration_date) AS INTEGER) AS created_year,
       CAST(month(registration_date) AS INTEGER) AS created_month,
       CAST(day(registration_date) AS INTEGER) AS created_day,
       concat_ws(' ', first_name, last_name) AS full_name,
       CASE WHEN DATE '2024-07-01' - registration_date < 30 THEN 'new'
            WHEN last_login IS NULL OR DATE '2024-07-01' - CAST(last_login AS DATE) > 90 THEN 'inactive'
            ELSE 'active' END AS user_status
FROM versions
"""

CURRENT_USERS_SQL = f"SELECT * FROM ({SILVER_USERS_SQL}) WHERE is_current"

_SPLIT = "TIMESTAMPTZ '2024-06-16 00:00:00+00'"
_HISTORY_BEFORE_SPLIT = SILVER_USERS_SQL.replace("FROM user_dumps", f"FROM user_dumps WHERE extracted_at < {_SPLIT}")
_BATCH_FROM_SPLIT = USER_OBSERVATIONS_SQL.replace("FROM user_dumps",
                                                  f"FROM user_dumps WHERE extracted_at >= {_SPLIT}")

CHANGED_USERS_SQL = f"""
WITH cur AS (
  SELECT * FROM ({_HISTORY_BEFORE_SPLIT}) WHERE is_current
), batch AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY extracted_at) AS rn
    FROM ({_BATCH_FROM_SPLIT})
  ) WHERE rn = 1
), pairs AS (
  SELECT b.user_id, b.extracted_at AS batch_extracted_at,
         list_filter([CASE WHEN b.email IS DISTINCT FROM c.email THEN 'email' END,
                      CASE WHEN b.phone_number IS DISTINCT FROM c.phone_number THEN 'phone_number' END,
                      CASE WHEN b.first_name IS DISTINCT FROM c.first_name THEN 'first_name' END,
                      CASE WHEN b.last_name IS DISTINCT FROM c.last_name THEN 'last_name' END],
                     lambda x: x IS NOT NULL) AS changed_columns,
         c.email AS old_email, b.email AS new_email
  FROM batch b JOIN cur c USING (user_id)
)
SELECT * FROM pairs WHERE len(changed_columns) > 0
"""

LISTING_STATUS_HISTORY_SQL = """
WITH obs AS (
  SELECT listing_id, extracted_at, min(lower(trim(status, ' '))) AS status
  FROM listing_dumps WHERE status IS NOT NULL GROUP BY listing_id, extracted_at
), flagged AS (
  SELECT *, CASE WHEN lag(status) OVER w IS NULL OR status <> lag(status) OVER w THEN 1 ELSE 0 END AS new_run
  FROM obs WINDOW w AS (PARTITION BY listing_id ORDER BY extracted_at)
), runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY listing_id ORDER BY extracted_at ROWS UNBOUNDED PRECEDING) AS run
  FROM flagged
), versions AS (
  SELECT listing_id, run, min(status) AS status, min(extracted_at) AS valid_from FROM runs GROUP BY listing_id, run
)
SELECT listing_id, status, valid_from,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY run) AS valid_to,
       lead(valid_from) OVER (PARTITION BY listing_id ORDER BY run) IS NULL AS is_current,
       CAST(run AS INTEGER) AS version
FROM versions
"""

PRICING_HISTORY_FROM_DUMPS_SQL = """
WITH per AS (
  SELECT listing_id, extracted_at, min(price) AS price FROM listing_dumps
  WHERE price IS NOT NULL AND NOT isnan(price) AND NOT isinf(price)
  GROUP BY listing_id, extracted_at
), flagged AS (
  SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY extracted_at) AS prev FROM per
)
SELECT listing_id, extracted_at AS changed_at, CAST(round(price, 2) AS DECIMAL(12,2)) AS price
FROM flagged WHERE prev IS NULL OR prev <> price
"""

# Merging the later batch into stored history must give the rebuild over all extracts.
SILVER_USERS_MERGE_SQL = SILVER_USERS_SQL
SILVER_USERS_REBUILD_SQL = SILVER_USERS_SQL
