"""Synthetic marketplace tables generated as Spark jobs.

Rows come from ``spark.range``; every random draw is a hash of (seed, row id, field name),
so the output depends only on the seed and the row count, never on partitioning, and any
number of rows can be written in parallel. Ids derive from the row id and are unique.
Listings are sold by generated users: a seller is drawn among the user row ids.

Values are raw-extract shaped (dates as text, an extract timestamp), so generated tables
can be run through bronze, silver and gold like real extracts.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import AS_OF, RUN_TS
from marketlake.functions import rules
from marketlake.functions.timeutil import ts_literal
from marketlake.sources.sinks import write_counted
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

USER_ID_BASE = 10_000_000
LISTING_ID_BASE = 20_000_000

# Value lists for the generated rows (made-up Belgian-style names and places).
CITIES = ["Antwerpen", "Gent", "Brugge", "Leuven", "Mechelen", "Hasselt", "Brussel", "Liège",
          "Namur", "Charleroi", "Mons", "Kortrijk", "Oostende", "Aalst", "Genk", "Wavre"]
PROVINCES = ["Antwerpen", "Oost-Vlaanderen", "West-Vlaanderen", "Vlaams-Brabant", "Limburg",
             "Brabant wallon", "Hainaut", "Liège", "Namur", "Luxembourg", "Bruxelles"]
FIRST_NAMES = ["Emma", "Noah", "Louise", "Liam", "Olivia", "Arthur", "Mila", "Lucas", "Elise", "Jules",
               "Marie", "Victor", "Chloé", "Léon", "Nora", "Finn", "Zoë", "Mathis", "Julie", "Rémi"]
LAST_NAMES = ["Peeters", "Janssens", "Maes", "Jacobs", "Mertens", "Willems", "Claes", "Goossens",
              "Wouters", "De Smet", "Dubois", "Lambert", "Dupont", "Martin", "Leroy", "Desmet"]
EMAIL_DOMAINS = ["example.com", "example.be", "mail.example.org", "post.example.net"]
STREETS = ["Kerkstraat", "Stationsstraat", "Rue de la Gare", "Dorpstraat", "Molenstraat", "Rue Haute"]
# Vehicle catalogue: (make, model, category, first model year, last model year).
VEHICLES = [
    ("Volkswagen", "Golf", "Hatchback", 2008, 2024), ("Volkswagen", "Passat", "Sedan", 2008, 2023),
    ("Renault", "Clio", "Hatchback", 2009, 2024), ("Peugeot", "308", "Hatchback", 2010, 2024),
    ("BMW", "3 Series", "Sedan", 2008, 2024), ("BMW", "X3", "SUV", 2010, 2024),
    ("Audi", "A4", "Sedan", 2008, 2024), ("Mercedes-Benz", "C-Class", "Sedan", 2008, 2024),
    ("Toyota", "Corolla", "Sedan", 2008, 2024), ("Toyota", "RAV4", "SUV", 2010, 2024),
    ("Škoda", "Octavia", "Wagon", 2009, 2024), ("Citroën", "C3", "Hatchback", 2010, 2024),
    ("Ford", "Focus", "Hatchback", 2008, 2022), ("Tesla", "Model 3", "Sedan", 2018, 2024),
    ("Volvo", "XC60", "SUV", 2009, 2024), ("Kia", "Sportage", "SUV", 2010, 2024),
]
USER_TYPES = ["dealer", "private"]
STATUSES = ["active", "sold", "expired"]
NEW_CONDITIONS = ["excellent", "good"]
USED_CONDITIONS = ["excellent", "good", "fair", "poor"]
VEHICLE_CATEGORIES = sorted({v[2] for v in VEHICLES})


def draw(seed: int, field: str, row: Column | None = None) -> Column:
    """A uniform draw in [0, 1) that depends only on (seed, row id, field)."""
    row = F.col("id") if row is None else row
    h = F.xxhash64(F.lit(seed), row, F.lit(field))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def draw_int(seed: int, field: str, low: int, high: int) -> Column:
    """A uniform integer in [low, high]."""
    return (F.lit(low) + F.floor(draw(seed, field) * F.lit(high - low + 1))).cast("long")


def choice(seed: int, field: str, values: list) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(draw(seed, field) * F.lit(len(values))) + 1).cast("int"))


def users_from_range(ids: DataFrame, seed: int = 42, as_of: date = AS_OF,
                     extracted_at: datetime = RUN_TS) -> DataFrame:
    """One user per row id: registered 3 years to 30 days before ``as_of``, login since then."""
    reg_days_ago = draw_int(seed, "reg", 30, 3 * 365)
    registration = F.date_sub(F.lit(as_of), reg_days_ago.cast("int"))
    login_day = F.date_add(registration, F.floor(draw(seed, "login") * (reg_days_ago + 1)).cast("int"))
    login_secs = draw_int(seed, "login_s", 0, 86_399)
    clock = F.format_string("%02d:%02d:%02d", (login_secs / 3600).cast("int"),
                            ((login_secs % 3600) / 60).cast("int"), (login_secs % 60).cast("int"))
    last_login = F.concat(F.date_format(login_day, "yyyy-MM-dd"), F.lit(" "), clock)
    first = choice(seed, "first", FIRST_NAMES)
    last = choice(seed, "last", LAST_NAMES)
    email = F.lower(F.concat_ws("", F.regexp_replace(F.concat_ws(".", first, last), " ", ""),
                                F.lpad(draw_int(seed, "mailno", 0, 9999).cast("string"), 4, "0"),
                                F.lit("@"), choice(seed, "domain", EMAIL_DOMAINS)))
    phone = F.concat(F.lit("+32 4"), F.lpad(draw_int(seed, "phone", 0, 99_999_999).cast("string"), 8, "0"))
    return ids.select(
        (F.col("id") + F.lit(USER_ID_BASE)).alias("user_id"),
        choice(seed, "user_type", USER_TYPES).alias("user_type"),
        F.date_format(registration, "yyyy-MM-dd").alias("registration_date"),
        (draw(seed, "verified") < 0.5).alias("email_verified"),
        choice(seed, "city", CITIES).alias("location"),
        last_login.alias("last_login"),
        email.alias("email"),
        phone.alias("phone_number"),
        first.alias("first_name"),
        last.alias("last_name"),
        choice(seed, "province", PROVINCES).alias("state"),
        F.lit("BE").alias("country"),
        ts_literal(extracted_at).alias("extracted_at"),
    )


def generate_users_table(spark: SparkSession, n: int, seed: int = 42, as_of: date = AS_OF) -> DataFrame:
    return users_from_range(spark.range(n), seed, as_of)


def _vehicle_field(idx: Column, pos: int) -> Column:
    arr = F.array(*[F.lit(v[pos]) for v in VEHICLES])
    return F.element_at(arr, idx)


def listings_from_range(ids: DataFrame, n_users: int, seed: int = 42, as_of: date = AS_OF,
                        extracted_at: datetime = RUN_TS) -> DataFrame:
    """One listing per row id; mileage and condition depend on new or used; priced at the base price +-10%."""
    vidx = (F.floor(draw(seed, "vehicle") * F.lit(len(VEHICLES))) + 1).cast("int")
    first_year, last_year = _vehicle_field(vidx, 3), _vehicle_field(vidx, 4)
    year = (first_year + F.floor(draw(seed, "year") * (last_year - first_year + 1))).cast("long")
    used = draw(seed, "used") < 0.5
    mileage = F.when(used, draw_int(seed, "km_used", 5_000, 150_000)).otherwise(draw_int(seed, "km_new", 0, 200))
    condition = F.when(used, choice(seed, "cond_used", USED_CONDITIONS)).otherwise(
        choice(seed, "cond_new", NEW_CONDITIONS))
    base = rules.base_price(year, mileage, as_of.year).cast("double")
    price = F.round(base * (F.lit(0.9) + F.lit(0.2) * draw(seed, "price")), 2)
    seller = F.floor(draw(seed, "seller") * F.lit(n_users)).cast("long") + F.lit(USER_ID_BASE)
    listing_id = F.col("id") + F.lit(LISTING_ID_BASE)
    return ids.select(
        listing_id.alias("listing_id"),
        F.concat(F.lit("V"), listing_id.cast("string")).alias("vehicle_id"),
        F.concat(F.lit("S"), seller.cast("string")).alias("seller_id"),
        _vehicle_field(vidx, 0).alias("make"),
        _vehicle_field(vidx, 1).alias("model"),
        year.alias("year"),
        price.alias("price"),
        _vehicle_field(vidx, 2).alias("category"),
        used.alias("is_used"),
        F.date_format(F.date_sub(F.lit(as_of), draw_int(seed, "listed", 0, 2 * 365).cast("int")),
                      "yyyy-MM-dd").alias("listing_date"),
        choice(seed, "status", STATUSES).alias("status"),
        choice(seed, "city", CITIES).alias("location"),
        mileage.alias("mileage"),
        condition.alias("condition"),
        (draw(seed, "featured") < 0.5).alias("is_featured"),
        choice(seed, "seller_type", USER_TYPES).alias("seller_type"),
        draw_int(seed, "zip", 1000, 9999).cast("string").alias("zip_code"),
        choice(seed, "province", PROVINCES).alias("state"),
        ts_literal(extracted_at).alias("extracted_at"),
    )


def generate_listings_table(spark: SparkSession, n: int, n_users: int, seed: int = 42,
                            as_of: date = AS_OF) -> DataFrame:
    return listings_from_range(spark.range(n), n_users, seed, as_of)


def _uuid_text(seed: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(seed), F.col("id").cast("string"), F.lit("uuid")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def car_sales_from_range(ids: DataFrame, seed: int = 42) -> DataFrame:
    """Contact records paired with a vehicle: a dotted-name e-mail with 4 digits, a two-line address."""
    first = choice(seed, "first", FIRST_NAMES)
    last = choice(seed, "last", LAST_NAMES)
    vidx = (F.floor(draw(seed, "vehicle") * F.lit(len(VEHICLES))) + 1).cast("int")
    first_year, last_year = _vehicle_field(vidx, 3), _vehicle_field(vidx, 4)
    year = (first_year + F.floor(draw(seed, "year") * (last_year - first_year + 1))).cast("string")
    email = F.lower(F.concat(F.regexp_replace(F.concat_ws(".", first, last), " ", ""), F.lit("."),
                             draw_int(seed, "mailno", 1000, 9999).cast("string"), F.lit("@"),
                             choice(seed, "domain", EMAIL_DOMAINS)))
    address = F.concat(choice(seed, "street", STREETS), F.lit(" "), draw_int(seed, "house", 1, 250).cast("string"),
                       F.lit("\n"), draw_int(seed, "zip", 1000, 9999).cast("string"), F.lit(" "),
                       choice(seed, "city", CITIES))
    phone = F.concat(F.lit("+32 4"), F.lpad(draw_int(seed, "phone", 0, 99_999_999).cast("string"), 8, "0"))
    return ids.select(
        _uuid_text(seed).alias("id"),
        F.concat_ws(" ", first, last).alias("name"),
        email.alias("email"),
        address.alias("address"),
        phone.alias("phone"),
        draw_int(seed, "sale_year", 2008, 2024).cast("string").alias("vehicle_year"),
        choice(seed, "category", VEHICLE_CATEGORIES).alias("vehicle_category"),
        F.concat_ws(" ", year, _vehicle_field(vidx, 0), _vehicle_field(vidx, 1)).alias("vehicle_year_make_model"),
    )


def generate_car_sales_table(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    return car_sales_from_range(spark.range(n), seed)


def generate_table(spark: SparkSession, n: int, recipe: Callable[[DataFrame], DataFrame], path: str,
                   partitions: int | None = None) -> int:
    """Make ``n`` rows with a row recipe over ``spark.range`` and write them as Parquet.

    The recipe maps a DataFrame of row ids (column ``id``) to the rows; with hash draws the
    output does not depend on ``partitions``. Returns the number of rows written.
    """
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    return write_counted(recipe(ids), path, "errorifexists")


def _generated(spark: SparkSession, n: int, recipe: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    folder = new_folder(spark, f"generated/{name}")
    generate_table(spark, n, recipe, folder)
    return spark.read.parquet(folder)


def _distinct_count(spark: SparkSession, tables_dir: str, table: str, col: str) -> int:
    return int(read_table(spark, tables_dir, table).agg(F.count_distinct(col)).first()[0])


def generate_users(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic users as the user extracts hold distinct users, written as Parquet."""
    n = _distinct_count(spark, tables_dir, "user_dumps", "user_id")
    return _generated(spark, n, lambda ids: users_from_range(ids, seed), "users")


def generate_listings(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic listings as the listing extracts hold, sold by as many generated users."""
    n_users = _distinct_count(spark, tables_dir, "user_dumps", "user_id")
    n = _distinct_count(spark, tables_dir, "listing_dumps", "listing_id")
    return _generated(spark, n, lambda ids: listings_from_range(ids, n_users, seed), "listings")


def generate_car_sales(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """As many synthetic car-sale contact records as the car_sales table holds."""
    n = int(read_table(spark, tables_dir, "car_sales").count())
    return _generated(spark, n, lambda ids: car_sales_from_range(ids, seed), "car_sales")
