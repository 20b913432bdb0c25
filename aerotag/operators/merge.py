"""Merging profiles of one person held under several user ids.

Identity: a card belongs to one person, so two user ids that bound the same
card belong to the same person (for example a legacy member id and its current
id). Only a code that names exactly one card is evidence: short legacy codes and
codes shared by several cards are ambiguous and link nobody. Persons are the connected
components of the graph that joins every user of a code to one of them. A
person's primary id is the id it bound a card with most recently. Rounds grow
with the logarithm of the longest chain of users, not with its length.

A code shared by very many users, or a user with very many codes, costs one row
per task; no pairs of users are ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotag.functions import keys
from aerotag.operators.components import connected_components
from aerotag.operators.upsert import USER_PROFILE_FIELDS
from aerotag.sources.snapshots import Attempts

def identifying_codes(cards: DataFrame) -> DataFrame:
    """Card codes held by exactly one card."""
    return (
        cards.where(F.col("dragoncode").isNotNull())
        .groupBy("dragoncode")
        .agg(F.count(F.lit(1)).alias("cards"))
        .where(F.col("cards") == 1)
        .select("dragoncode")
    )


def identity_clusters(bindings: DataFrame, cards: DataFrame, work_dir: str) -> DataFrame:
    """user_id -> primary_user_id for every user bound to an identifying card code."""
    edges = (
        bindings.where(F.col("user_id").isNotNull() & F.col("dragoncode").isNotNull())
        .join(identifying_codes(cards), "dragoncode", "left_semi")
        .groupBy("user_id", "dragoncode")
        .agg(F.max("createtime").alias("bound_at"))
    )
    edges = bindings.sparkSession.read.parquet(Attempts(bindings.sparkSession, work_dir).write_parquet(edges))
    first = edges.groupBy("dragoncode").agg(F.min("user_id").alias("first"))
    people = connected_components(edges.join(first, "dragoncode"), "user_id", "first").withColumnRenamed("id", "user_id")
    own = edges.groupBy("user_id").agg(F.max(F.struct("bound_at", "user_id")).alias("label"))
    person = own.join(people, "user_id", "left").select("user_id", "label", F.coalesce("component", "user_id").alias("component"))
    latest = person.groupBy("component").agg(F.max("label").getField("user_id").alias("primary_user_id"))
    return person.join(latest, "component").select("user_id", "primary_user_id")


def linked_users(links: DataFrame) -> DataFrame:
    """user_id -> person_id for every id in ``links`` (user_id, same_user_id): the least id that links lead to.

    Links with a null id say nothing. An id linked to itself alone is a person of its own.
    """
    links = links.where(F.col("user_id").isNotNull() & F.col("same_user_id").isNotNull()).select("user_id", "same_user_id")
    people = connected_components(links, "user_id", "same_user_id").withColumnRenamed("id", "user_id")
    known = links.select(F.explode(F.array("user_id", "same_user_id")).alias("user_id")).distinct()
    return known.join(people, "user_id", "left").select("user_id", F.coalesce("component", "user_id").alias("person_id"))


def merge_user_profiles(profiles: DataFrame, identities: DataFrame) -> DataFrame:
    """One user profile per person, keyed by the person's primary id.

    Profiles of users without a usable binding stay as they are. For a person
    with several profiles, each usage field is taken from the most recently
    updated profile that sets it, card tiers are the union of all (distinct,
    ascending), and ``mergedProfiles`` counts the profiles folded in.
    """
    owner = F.expr("try_cast(substring(id, 1, length(id) - 1) AS BIGINT)")
    parsed = profiles.withColumn("user_id", F.when(F.col("id").endswith(keys.PROFILE_SUFFIX), owner))
    singles = parsed.where(F.col("user_id").isNull()).select(
        *["id", *USER_PROFILE_FIELDS], F.lit(1).cast("bigint").alias("mergedProfiles")
    )
    tagged = (
        parsed.where(F.col("user_id").isNotNull())
        .join(identities, "user_id", "left")
        .withColumn("person", F.coalesce(F.col("primary_user_id"), F.col("user_id")))
    )
    updated = F.coalesce(F.try_to_timestamp(F.col("updateTime")), F.lit("0001-01-01 00:00:00").cast("timestamp"))
    is_primary = F.col("user_id") == F.col("person")
    order = F.struct(updated.alias("u"), is_primary.alias("p"), F.col("id").alias("i"))
    fields = [f for f in USER_PROFILE_FIELDS if f not in ("longTengId", "cardType", "updateTime")]
    # One row per (profile, tier): each person's tier set is collected from
    # single labels, so its buffer holds each distinct tier once however many
    # profiles the person has. Position 0 (or no tier) marks one row per profile.
    exploded = tagged.withColumn("order", order).select(
        "*", F.posexplode_outer("cardType").alias("pos", "tier")
    )
    people = (
        exploded.groupBy("person")
        .agg(
            *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("order"))).alias(f) for f in fields],
            F.max_by(F.col("updateTime"), F.when(F.col("updateTime").isNotNull(), F.col("order"))).alias("updateTime"),
            F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).alias("mergedProfiles"),
            F.max(F.col("cardType").isNotNull()).alias("has_cards"),
            F.sort_array(F.collect_set("tier")).alias("tiers"),
        )
        .select(
            keys.profile_id("person").alias("id"),
            keys.user_text("person").alias("longTengId"),
            *fields,
            F.when(F.col("has_cards"), F.col("tiers")).alias("cardType"),
            "updateTime",
            "mergedProfiles",
        )
    )
    return people.unionByName(singles)


def merge_service_counters(documents: DataFrame, identities: DataFrame) -> DataFrame:
    """Service documents with one limousine counter per person.

    Counter documents (id "<user id>*") of all of a person's user ids are folded
    into one document of the primary id, their counters summed (null if none is
    set). Tier lists and spend documents are left as they are.
    """
    is_counter = F.col("id").endswith(keys.PROFILE_SUFFIX)
    others = documents.where(~is_counter)
    counters = (
        documents.where(is_counter)
        .withColumn("user_id", F.expr("try_cast(userId AS BIGINT)"))
        .join(identities, "user_id", "left")
        .withColumn("person", F.coalesce(F.col("primary_user_id").cast("string"), F.col("userId")))
    )
    primary_first = F.struct((F.col("userId") == F.col("person")).alias("p"), F.col("id").alias("i"))
    folded = counters.groupBy("person").agg(
        F.sum("limousineUsageNum").alias("limousineUsageNum"),
        *[
            F.max_by(F.col(f), F.when(F.col(f).isNotNull(), primary_first)).alias(f)
            for f in ("restaurantCode", "averageOrderAmount", "cardType")
        ],
    )
    merged = folded.select(
        F.concat(F.col("person"), F.lit(keys.PROFILE_SUFFIX)).alias("id"),
        F.col("person").alias("userId"),
        "restaurantCode",
        "averageOrderAmount",
        "limousineUsageNum",
        "cardType",
    )
    return merged.unionByName(others.select(merged.columns))


# The merged user profiles as DuckDB SQL. The recursive step lists every pair of
# users reachable through shared identifying codes, which is fine for checking
# small tables but is not how the Spark job works.
USER_MERGE_SQL = """WITH RECURSIVE
codes AS (SELECT dragoncode FROM tbldragoncard WHERE dragoncode IS NOT NULL GROUP BY dragoncode HAVING count(*) = 1),
edges AS (
  SELECT b.user_id, b.dragoncode, max(b.createtime) AS bound_at
  FROM tb_bindrecord b JOIN codes c ON b.dragoncode = c.dragoncode
  WHERE b.user_id IS NOT NULL GROUP BY b.user_id, b.dragoncode
),
own AS (SELECT user_id, max(bound_at) AS bound_at FROM edges GROUP BY user_id),
reach(a, b) AS (
  SELECT user_id, user_id FROM own
  UNION
  SELECT r.a, e2.user_id FROM reach r JOIN edges e1 ON e1.user_id = r.b JOIN edges e2 ON e2.dragoncode = e1.dragoncode
),
ident AS (
  SELECT r.a AS user_id, arg_max(o.user_id, {'t': o.bound_at, 'u': o.user_id}) AS primary_user_id
  FROM reach r JOIN own o ON o.user_id = r.b GROUP BY r.a
),
parsed AS (
  SELECT *, CASE WHEN ends_with(id, '*') THEN try_cast(left(id, length(id) - 1) AS BIGINT) END AS user_id FROM dmp_user
),
tagged AS (
  SELECT p.*, coalesce(i.primary_user_id, p.user_id) AS person,
         {'u': coalesce(try_cast(p.updateTime AS TIMESTAMPTZ), TIMESTAMPTZ '0001-01-01 00:00:00+00'),
          'p': p.user_id = coalesce(i.primary_user_id, p.user_id), 'i': p.id} AS ord
  FROM parsed p LEFT JOIN ident i ON p.user_id = i.user_id
  WHERE p.user_id IS NOT NULL
),
tiers AS (
  SELECT person, list_sort(list(DISTINCT t)) AS tiers FROM (SELECT person, unnest(cardType) AS t FROM tagged) GROUP BY person
),
people AS (
  SELECT person,
    arg_max(limousineUsage, ord) FILTER (WHERE limousineUsage IS NOT NULL) AS limousineUsage,
    arg_max(restaurantUsage, ord) FILTER (WHERE restaurantUsage IS NOT NULL) AS restaurantUsage,
    arg_max(parkingUsage, ord) FILTER (WHERE parkingUsage IS NOT NULL) AS parkingUsage,
    arg_max(vvipUsage, ord) FILTER (WHERE vvipUsage IS NOT NULL) AS vvipUsage,
    arg_max(cipUsage, ord) FILTER (WHERE cipUsage IS NOT NULL) AS cipUsage,
    arg_max(updateTime, ord) FILTER (WHERE updateTime IS NOT NULL) AS updateTime,
    count(*) AS mergedProfiles,
    bool_or(cardType IS NOT NULL) AS has_cards
  FROM tagged GROUP BY person
)
SELECT CAST(p.person AS VARCHAR) || '*' AS id, CAST(p.person AS VARCHAR) AS longTengId,
       limousineUsage, restaurantUsage, parkingUsage, vvipUsage, cipUsage,
       CASE WHEN has_cards THEN coalesce(t.tiers, []::VARCHAR[]) END AS cardType, updateTime, mergedProfiles
FROM people p LEFT JOIN tiers t ON p.person = t.person
UNION ALL
SELECT id, longTengId, limousineUsage, restaurantUsage, parkingUsage, vvipUsage, cipUsage, cardType, updateTime, 1
FROM parsed WHERE user_id IS NULL
"""

# The persons behind linked ids as DuckDB SQL.
LINKED_USERS_SQL = """
WITH RECURSIVE e AS (
  SELECT user_id AS a, same_user_id AS b FROM tb_user_link WHERE user_id IS NOT NULL AND same_user_id IS NOT NULL
  UNION SELECT same_user_id, user_id FROM tb_user_link WHERE user_id IS NOT NULL AND same_user_id IS NOT NULL
), r(a, b) AS (SELECT a, a FROM e UNION SELECT r.a, e.b FROM r JOIN e ON r.b = e.a)
SELECT a AS user_id, min(b) AS person_id FROM r GROUP BY a
"""
