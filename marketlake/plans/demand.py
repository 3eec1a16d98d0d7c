"""What buyers look for, and where, against what is on offer there.

Makes and models are phrases of one word or more. They are looked up by the runs of words in a search, so a search meets only the phrases that
it holds: the work grows with the searches' words and not with searches times phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.operators.phrases import spaced_words, word_runs
from marketlake.plans.silver import SILVER_LISTINGS_SQL, listings_current
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table


def make_phrases(listings: DataFrame) -> DataFrame:
    """(phrase, make): the words that name a make, its own or those of one of its models."""
    make = spaced_words("make")
    phrase = F.explode(F.array(make, spaced_words("model")))
    return listings.select(phrase.alias("phrase"), make.alias("make")).filter("phrase <> '' AND make <> ''").distinct()


def searches_by_make(searches: DataFrame, phrases: DataFrame) -> DataFrame:
    """(make, location, searches, searchers): searches that name the make, each once however often it does.

    Equal searches of one user at one place are counted before anything is looked up.
    """
    lengths = [r[0] for r in phrases.select(F.size(F.split("phrase", " "))).distinct().collect()]
    counted = (searches.select(spaced_words("search_query").alias("query"), "location", "user_id").filter("query <> ''")
               .groupBy("query", "location", "user_id").agg(F.count(F.lit(1)).alias("searches")))
    runs = counted.select("*", F.explode(word_runs("query", lengths)).alias("phrase"))
    named = runs.join(phrases, "phrase").groupBy("query", "location", "user_id", "make").agg(F.first("searches").alias("searches"))
    # One row for each user first: then a make that most users look for is added up within the tasks.
    by_user = named.groupBy("make", "location", "user_id").agg(F.sum("searches").alias("searches"))
    return by_user.groupBy("make", "location").agg(F.sum("searches").alias("searches"), F.count("user_id").alias("searchers"))


def demand_and_supply(demand: DataFrame, listings: DataFrame) -> DataFrame:
    """Per make and location, the searches beside the active listings; what is missing on either side is 0."""
    supply = (listings.filter("listing_status = 'active'").groupBy(spaced_words("make").alias("make"), F.col("city").alias("location"))
              .agg(F.count(F.lit(1)).alias("active_listings")))

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long").alias(column)

    both = demand.unionByName(supply, allowMissingColumns=True)
    return (both.groupBy("make", "location").agg(total("searches"), total("searchers"), total("active_listings"))
            .withColumn("searches_per_listing", rules.ratio(F.col("searches"), F.col("active_listings"))))


def demand_vs_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that name a make or one of its models, beside the active listings, per make and city."""
    listings = listings_current(read_table(spark, tables_dir, "listing_dumps")).select("make", "model", "city", "listing_status")
    # Stored, the phrases have a known size, by which the planner decides whether to send them to all tasks.
    folder = new_folder(spark, "work/make-phrases")
    make_phrases(listings).write.parquet(folder)
    return demand_and_supply(searches_by_make(read_table(spark, tables_dir, "search_activity"), spark.read.parquet(folder)), listings)


# --- reference SQL (DuckDB) -----------------------------------------------------------------


def _words_sql(text: str) -> str:
    return f"trim(regexp_replace(lower({text}), '[ \\t\\r\\n]+', ' ', 'g'), ' ')"


DEMAND_VS_INVENTORY_SQL = f"""
WITH l AS (SELECT {_words_sql('make')} AS make, {_words_sql('model')} AS model, city, listing_status FROM ({SILVER_LISTINGS_SQL})),
p AS (SELECT make, make AS phrase FROM l UNION SELECT make, model FROM l),
s AS (SELECT search_id, {_words_sql('search_query')} AS query, location, user_id FROM search_activity),
n AS (SELECT DISTINCT make, search_id, location, user_id FROM s JOIN p
      ON phrase <> '' AND make <> '' AND contains(' ' || query || ' ', ' ' || phrase || ' ')),
d AS (SELECT make, location, count(*) AS searches, count(DISTINCT user_id) AS searchers, 0 AS active FROM n GROUP BY 1, 2
      UNION ALL SELECT make, city, 0, 0, count(*) FROM l WHERE listing_status = 'active' GROUP BY 1, 2)
SELECT make, location, CAST(sum(searches) AS BIGINT) AS searches, CAST(sum(searchers) AS BIGINT) AS searchers,
       CAST(sum(active) AS BIGINT) AS active_listings, CAST(sum(searches) AS DOUBLE) / NULLIF(sum(active), 0) AS searches_per_listing
FROM d GROUP BY 1, 2
"""
