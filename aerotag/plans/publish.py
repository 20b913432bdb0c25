"""Sending the documents that a daily run added or changed to the document store.

Both profile stores are compared with what they were before the run, field by field.
Every document is sent under an id that stays the same from run to run, as an upsert, so
sending the same rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotag.functions.dates import DateLike
from aerotag.plans import daily, profile_builds
from aerotag.sources import document_store, schemas
from aerotag.sources.tables import SourceTables

# Document store index of each profile store.
INDEXES = {"dmp_user": "dmp-user", "cip_user": "cip"}
COLUMNS = ("store", "doc_id", "id", "userId", "restaurantCode", "averageOrderAmount", "limousineUsageNum", *schemas.USAGE_FIELDS, "cardType", "updateTime")


def service_document_id() -> Column:
    """A text that no two service documents share: the id, or the user and product of a spend document.

    Ids alone do not do: user 1's spend on product 11 and user 111's tier list have the same.
    """
    return F.when(F.col("restaurantCode").isNull(), F.col("id")).otherwise(F.concat("userId", F.lit("/"), "restaurantCode"))


def documents(users: DataFrame, services: DataFrame) -> DataFrame:
    """The documents of both stores with the same columns, and the id each is sent under."""
    users = users.withColumnRenamed("longTengId", "userId").withColumns({"store": F.lit("dmp_user"), "doc_id": F.col("id")})
    services = services.withColumns({"store": F.lit("cip_user"), "doc_id": service_document_id()})
    return users.unionByName(services, allowMissingColumns=True).select(*COLUMNS)


def changed_documents(tables: SourceTables, root: str, as_of: DateLike) -> DataFrame:
    """Documents of the stores under ``root`` that the run of ``as_of`` added or changed, each once."""
    users, services = daily.user_store(tables, root), daily.service_store(tables, root)
    before = documents(users.base_for(as_of, tables.user_profiles()), services.base_for(as_of, tables.service_profiles()))
    # EXCEPT compares whole rows: nulls are equal, arrays in their order.
    return documents(users.read(as_of), services.read(as_of)).subtract(before)


def send(changed: DataFrame, nodes: str, port: int = 9200) -> None:
    """Upsert ``changed`` into the document store; missing indexes are created, null fields are not sent."""
    options = document_store.upsert_options(nodes, port, id_field="doc_id") | {"es.mapping.exclude": "doc_id"}
    for store, index in INDEXES.items():
        document_store.write_documents(changed.where(F.col("store") == store).drop("store"), index, options)


_USAGE_SQL = ", ".join(schemas.USAGE_FIELDS)


def _documents_sql(users: str, services: str) -> str:
    return f"""
SELECT 'dmp_user' AS store, id AS doc_id, id, longTengId AS userId, NULL AS restaurantCode, CAST(NULL AS FLOAT) AS averageOrderAmount,
       CAST(NULL AS BIGINT) AS limousineUsageNum, {_USAGE_SQL}, cardType, updateTime FROM ({users}) u
UNION ALL
SELECT 'cip_user', CASE WHEN restaurantCode IS NULL THEN id ELSE userId || '/' || restaurantCode END, id, userId, restaurantCode, averageOrderAmount,
       limousineUsageNum, NULL, NULL, NULL, NULL, NULL, cardType, NULL FROM ({services}) s
"""


# The documents that a first run changes as DuckDB SQL. {first_day} is the first day of recent
# orders, {counted_day} the day whose limousine orders are counted.
_SERVICES_SQL = profile_builds.CIP_PROFILE_BUILD_SQL.replace("{first_day}", "{counted_day}").replace("{last_day}", "{counted_day}")
CHANGED_DOCUMENTS_SQL = (
    f"SELECT * FROM ({_documents_sql(daily.FIRST_RUN_USER_STORE_SQL, _SERVICES_SQL)}) n"
    f" EXCEPT SELECT * FROM ({_documents_sql('FROM dmp_user', 'FROM cip_user')}) o"
)
