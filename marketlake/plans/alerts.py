"""New listings for users who searched for something like them.

Three exact reductions keep the work far below users times listings. Listings with the same words match the same searches, so they are handled
as one kind, of which a user can only get the best few. Searches with the same words are looked up once, by their rarest word. And users who
searched for the same things get the same listings, so these are chosen once for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.operators.phrases import spaced_words
from marketlake.operators.ranking import top_k_per_group
from marketlake.plans.silver import CURRENT_USERS_SQL, SILVER_LISTINGS_SQL, latest_users, listings_current
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

LISTINGS_PER_USER = 10


def word_set(text: Column | str) -> Column:
    """The different words of a text in order, as one text; the same for texts that differ in order and repetition only."""
    return F.array_join(F.array_sort(F.array_distinct(F.split(spaced_words(text), " "))), " ")


def texts_within(queries: DataFrame, texts: DataFrame) -> DataFrame:
    """(query, text): every text that holds all words of a query. Both sides are word sets, each once.

    A query is only compared with the texts that hold its rarest word.
    """
    by_word = texts.select("text", F.explode(F.split("text", " ")).alias("word"))
    frequency = by_word.groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    rarest = (queries.select("query", F.explode(F.split("query", " ")).alias("word")).join(frequency, "word", "left")
              .groupBy("query").agg(F.min_by("word", F.struct(F.coalesce("texts", F.lit(0)), "word")).alias("word")))
    missing = F.array_except(F.split("query", " "), F.split("text", " "))
    return rarest.join(by_word, "word").filter(F.size(missing) == 0).select("query", "text")


def matched_searches(searches: DataFrame, found: DataFrame, rows_per_task: int = 1_000_000) -> DataFrame:
    """``searches`` joined with the texts ``found`` for their query.

    A few searches can match very many texts, so the number of tasks follows the rows that come out, and the users of a
    query are dealt to several tasks.
    """
    rows = (searches.groupBy("query").agg(F.count(F.lit(1)).alias("users"))
            .join(found.groupBy("query").agg(F.count(F.lit(1)).alias("texts")), "query").agg(F.sum(F.col("users") * F.col("texts"))).first()[0])
    tasks = max(searches.sparkSession.sparkContext.defaultParallelism, (rows or 0) // rows_per_task + 1)
    parts = min(tasks, 16)
    keys = ["query", "part"]
    dealt = searches.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(parts)).cast("int")).repartition(tasks, *keys)
    copied = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).repartition(tasks, *keys)
    return dealt.join(copied, keys).drop("part")


def matching_listings(searches: DataFrame, listings: DataFrame, k: int = LISTINGS_PER_USER) -> DataFrame:
    """(user_id, rnk, listing_id, matches): the k listings that most of a user's searches match, then the latest, then the smallest id.

    ``searches`` has user_id and search_query, ``listings`` has listing_id, listing_date and words (one text).
    Searches without a user or without words match nothing.
    """
    spark = searches.sparkSession
    folder = new_folder(spark, "work/listing-alerts")
    newest = [F.col("listing_date").desc(), F.col("listing_id")]
    top_k_per_group(listings.select("listing_id", "listing_date", word_set("words").alias("text")), ["text"], newest, k,
                    spread_col="listing_id", rank_col="place").write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")

    (searches.select("user_id", word_set("search_query").alias("query")).filter("user_id IS NOT NULL AND query <> ''")
     .groupBy("user_id", "query").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{folder}/searches"))
    searched = spark.read.parquet(f"{folder}/searches")
    # Two hashes of 64 bits tell apart what users searched for, without gathering a user's searches in one row.
    interests = [F.bit_xor(F.xxhash64("query", "n", F.lit(seed))).alias(f"interest_{seed}") for seed in (1, 2)]
    users = searched.groupBy("user_id").agg(*interests)
    same = ["interest_1", "interest_2"]
    models = users.groupBy(*same).agg(F.min("user_id").alias("model"))

    texts_within(searched.select("query").distinct(), kinds.filter("place = 1").select("text")).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    model_searches = searched.join(models.select(F.col("model").alias("user_id")), "user_id", "left_semi")
    matches = matched_searches(model_searches, found).groupBy(F.col("user_id").alias("model"), "text").agg(F.sum("n").alias("matches"))
    best = [F.col("matches").desc(), *newest]
    best_kinds = top_k_per_group(matches.join(kinds.filter("place = 1"), "text"), ["model"], best, k).select("model", "text", "matches")
    chosen = top_k_per_group(best_kinds.join(kinds, "text"), ["model"], best, k).select("model", "rnk", "listing_id", "matches")
    return users.join(models.join(chosen, "model"), same).select("user_id", "rnk", "listing_id", "matches")


def new_listing_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to ten new active listings for each user whose searches they match, with the user's current e-mail address."""
    fuel = read_table(spark, tables_dir, "vehicle_specs").select("vehicle_id", "fuel_type")
    listings = (listings_current(read_table(spark, tables_dir, "listing_dumps"))
                .filter((F.col("listing_status") == "active") & (rules.listing_age_segment("listing_age_days") == "new"))
                .join(fuel, "vehicle_id", "left")
                .select("listing_id", "listing_date", F.concat_ws(" ", "make", "model", "category", "city", "fuel_type").alias("words")))
    alerts = matching_listings(read_table(spark, tables_dir, "search_activity"), listings)
    users = latest_users(read_table(spark, tables_dir, "user_dumps")).select("user_id", "email")
    return alerts.join(users, "user_id", "left").select("user_id", "rnk", "listing_id", "matches", "email")


# --- reference SQL (DuckDB) -----------------------------------------------------------------


def _words_sql(text: str) -> str:
    return f"string_split(trim(regexp_replace(lower({text}), '[ \\t\\r\\n]+', ' ', 'g'), ' '), ' ')"


NEW_LISTING_ALERTS_SQL = f"""
WITH l AS (
  SELECT listing_id, listing_date, {_words_sql("concat_ws(' ', make, model, l.category, city, fuel_type)")} AS words
  FROM ({SILVER_LISTINGS_SQL}) l LEFT JOIN (SELECT vehicle_id, fuel_type FROM vehicle_specs) v ON v.vehicle_id = l.vehicle_id
  WHERE listing_status = 'active' AND listing_age_days <= 7
), s AS (SELECT user_id, {_words_sql('search_query')} AS words FROM search_activity WHERE user_id IS NOT NULL),
m AS (
  SELECT user_id, listing_id, listing_date, count(*) AS matches
  FROM s JOIN l ON s.words <> [''] AND list_has_all(l.words, s.words) GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY matches DESC, listing_date DESC, listing_id) AS rnk FROM m)
SELECT r.user_id, CAST(rnk AS INTEGER) AS rnk, listing_id, matches, email
FROM r LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.user_id = r.user_id WHERE rnk <= 10
"""
