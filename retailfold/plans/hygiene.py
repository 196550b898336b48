"""Loading, cleaning, reshaping and data-quality jobs over the raw feeds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.functions.columns import first_character
from retailfold.operators import cleaning, quality, reshape
from retailfold.sources import releases, tables
from retailfold.sources.schemas import PURCHASE_COLUMNS, SCHEMAS

_ALL = ", ".join(PURCHASE_COLUMNS)
#: The group of releases that typed loads make.
LOADS = "loads"
TYPED_TABLES = ("purchases", "products", "people")


def load_typed_tables(spark: SparkSession, in_dir: str, out_dir: str, names=TYPED_TABLES, database: str = "typed") -> DataFrame:
    """Copy the raw files into typed tables of the same names; the new load replaces the old one as a whole.

    Every file's schema is checked before anything is written, so a file that
    cannot be read with its declared types fails the job and nothing changes.
    The load is a release (see :mod:`retailfold.sources.releases`): one that fails
    midway is never seen, and the previous load stays readable until the new one
    is complete. The catalogue's tables ``<database>.<name>`` and
    :func:`read_loaded_table` show the newest. Rows are copied as read. Returns
    ``table_name, row_count``, the count taken from the written table.
    """
    for name in names:
        tables.check_schema(spark, tables.table_path(in_dir, name), SCHEMAS[name])
    copies = {name: lambda _, name=name: tables.read_table(spark, in_dir, name) for name in names}
    loaded = releases.publish_release(spark, out_dir, LOADS, copies, database)
    return spark.createDataFrame([(name, written.count()) for name, written in loaded.items()], "table_name string, row_count bigint")


def current_load(spark: SparkSession, out_dir: str) -> str | None:
    """Id of the newest complete load under ``out_dir``; None before the first one."""
    return releases.current_release(spark, out_dir, LOADS)


def read_loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A typed table as of the newest complete load."""
    return releases.read_release(spark, out_dir, LOADS, name)


LOAD_TYPED_TABLES_SQL = """
SELECT 'purchases' AS table_name, count(*) AS row_count FROM purchases
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'people', count(*) FROM people
"""


def clean_purchases_job(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Write ``purchases_clean`` (one row per id) and ``purchases_quarantine`` (rows with a reason)."""
    kept, bad = cleaning.clean_purchases(tables.purchases(spark, in_dir))
    tables.publish(bad, "purchases_quarantine", out_dir)
    return tables.publish(kept, "purchases_clean", out_dir)


CLEAN_PURCHASES_SQL = f"""
WITH good AS (
  SELECT * FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at, total ASC NULLS LAST, quantity ASC NULLS LAST,
                                              user_id, product_id, subtotal NULLS FIRST, tax NULLS FIRST,
                                              created_at) AS rn
  FROM good
)
SELECT {_ALL} FROM r WHERE rn = 1
"""


def distinct_purchases(purchases: DataFrame) -> DataFrame:
    """Each distinct row once (all nine columns compared, nulls equal)."""
    return purchases.distinct()


DISTINCT_PURCHASES_SQL = f"SELECT DISTINCT {_ALL} FROM purchases"


def duplicate_purchase_ids(purchases: DataFrame) -> DataFrame:
    return quality.duplicate_keys(purchases, ["id"])


DUPLICATE_KEYS_SQL = "SELECT id, count(*) AS n FROM purchases GROUP BY id HAVING count(*) > 1"


def uniqueness_check(purchases: DataFrame, people: DataFrame) -> DataFrame:
    return quality.uniqueness_checks({("purchases", "id"): purchases, ("people", "id"): people})


UNIQUENESS_CHECK_SQL = """
SELECT 'purchases' AS table_name, 'id' AS column_name,
       NOT EXISTS (SELECT id FROM purchases GROUP BY id HAVING count(*) > 1) AS is_unique
UNION ALL
SELECT 'people', 'id', NOT EXISTS (SELECT id FROM people GROUP BY id HAVING count(*) > 1)
"""

DROP_MISSING_SQL = f"""
SELECT {_ALL} FROM purchases WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
"""


def fill_quantity_constant(purchases: DataFrame, value: int = 99) -> DataFrame:
    return cleaning.fill_constant(purchases, "quantity", value)


FILL_QUANTITY_CONSTANT_SQL = f"SELECT {_ALL.replace('quantity', 'coalesce(quantity, 99) AS quantity')} FROM purchases"


def fill_title_from_id(products: DataFrame) -> DataFrame:
    """Missing titles become the first character of the product id."""
    return cleaning.fill_from(products, "title", first_character("id"))


FILL_TITLE_FROM_ID_SQL = "SELECT id, coalesce(title, substr(CAST(id AS VARCHAR), 1, 1)) AS title, rating FROM products"


def fill_quantity_mean(purchases: DataFrame) -> DataFrame:
    return cleaning.fill_mean(purchases, "quantity")


FILL_QUANTITY_MEAN_SQL = f"""
SELECT {_ALL.replace('quantity', 'coalesce(CAST(quantity AS DOUBLE), (SELECT avg(CAST(quantity AS DOUBLE)) FROM purchases)) AS quantity')}
FROM purchases
"""


def total_sign_profile(purchases: DataFrame) -> DataFrame:
    return quality.sign_profile(purchases, "total", null_as=-1)


SIGN_PROFILE_SQL = """
SELECT CAST(coalesce(sign(total), -1) AS INTEGER) AS sign, count(*) AS n FROM purchases GROUP BY 1
"""


def recode_people_source(people: DataFrame) -> DataFrame:
    return cleaning.recode_source(people.select("id", "name", "source"))


SOURCE_CLEAN_SQL = """
CASE WHEN trim(source) IS NULL OR trim(source) = '' THEN NULL
     WHEN lower(trim(source)) IN ('facebook', 'fb') THEN 'Facebook'
     WHEN lower(trim(source)) IN ('twitter', 'twtr') THEN 'Twitter'
     WHEN lower(trim(source)) IN ('google', 'google ads') THEN 'Google'
     WHEN lower(trim(source)) = 'organic' THEN 'Organic'
     WHEN lower(trim(source)) = 'affiliate' THEN 'Affiliate'
     WHEN lower(trim(source)) IN ('instagram', 'ig') THEN 'Instagram'
     ELSE trim(source) END
"""

RECODE_SOURCE_SQL = f"SELECT id, name, source, {SOURCE_CLEAN_SQL} AS source_clean FROM people"


def member_people(partner_members: DataFrame, people: DataFrame, width: int = 8) -> DataFrame:
    """Partner memberships with the people whose zero-padded id equals the stored member code."""
    dim = people.select(F.col("id").alias("user_id"), "name", "source")
    joined = cleaning.padded_key_join(partner_members, dim, "member_code", "user_id", width)
    return joined.select("membership_id", "member_code", "partner", "user_id", "name", "source")


PADDED_KEY_JOIN_SQL = """
SELECT m.membership_id, m.member_code, m.partner, p.id AS user_id, p.name, p.source
FROM partner_members m LEFT JOIN people p ON m.member_code = lpad(CAST(p.id AS VARCHAR), 8, '0')
"""


def unpivot_qualifications(sheet: DataFrame) -> DataFrame:
    return reshape.unpivot_slots(sheet, ["id"], "qualification_id_", [1, 2, 3], "qualification_id")


UNPIVOT_QUALIFICATIONS_SQL = """
SELECT id, 1 AS slot, qualification_id_1 AS qualification_id FROM qualification_sheet
UNION ALL SELECT id, 2, qualification_id_2 FROM qualification_sheet
UNION ALL SELECT id, 3, qualification_id_3 FROM qualification_sheet
"""


def purchase_completeness(purchases: DataFrame) -> DataFrame:
    return quality.completeness_rate(purchases, PURCHASE_COLUMNS)


COMPLETENESS_RATE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS DOUBLE) / nullif(count(*), 0) AS rate FROM purchases"
    for c in PURCHASE_COLUMNS
)


def negative_total_rate(purchases: DataFrame) -> DataFrame:
    return quality.violation_rate(purchases, F.col("total") < 0)


VIOLATION_RATE_SQL = "SELECT CAST(count(*) FILTER (WHERE total < 0) AS DOUBLE) / nullif(count(*), 0) AS rate FROM purchases"


def purchase_quality_report(purchases: DataFrame) -> DataFrame:
    rates = {
        "id_rate": F.col("id").isNotNull(),
        "user_id_rate": F.col("user_id").isNotNull(),
        "product_id_rate": F.col("product_id").isNotNull(),
        "created_at_rate": F.col("created_at").isNotNull(),
        "negative_total_rate": F.col("total") < 0,
    }
    return quality.quality_report(purchases, rates, unique_key="id")


QUALITY_REPORT_SQL = """
SELECT count(*) AS rows,
       CAST(count(id) AS DOUBLE) / nullif(count(*), 0) AS id_rate,
       CAST(count(user_id) AS DOUBLE) / nullif(count(*), 0) AS user_id_rate,
       CAST(count(product_id) AS DOUBLE) / nullif(count(*), 0) AS product_id_rate,
       CAST(count(created_at) AS DOUBLE) / nullif(count(*), 0) AS created_at_rate,
       CAST(count(*) FILTER (WHERE total < 0) AS DOUBLE) / nullif(count(*), 0) AS negative_total_rate,
       NOT EXISTS (SELECT id FROM purchases GROUP BY id HAVING count(*) > 1) AS id_unique
FROM purchases
"""


def clean_people_job(spark: SparkSession, in_dir: str, out_dir: str) -> DataFrame:
    """Write the ``people_clean`` dimension: one row per id, trimmed name, unified source."""
    return tables.publish(cleaning.clean_people(tables.people(spark, in_dir)), "people_clean", out_dir)


CLEAN_PEOPLE_SQL = f"""
SELECT DISTINCT id, trim(name) AS name, {SOURCE_CLEAN_SQL} AS source_clean FROM people
"""


# ---------------------------------------------------------------- runners


def _out(spark: SparkSession, out_dir: str | None) -> str:
    return out_dir or tables.output_dir(spark)


def run_load_typed_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return load_typed_tables(spark, data_dir, os.path.join(_out(spark, out_dir), "typed"))


def run_clean_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_purchases_job(spark, data_dir, _out(spark, out_dir))


def run_clean_people(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return clean_people_job(spark, data_dir, _out(spark, out_dir))


def run_distinct_purchases(spark, data_dir):
    return distinct_purchases(tables.purchases(spark, data_dir))


def run_duplicate_keys(spark, data_dir):
    return duplicate_purchase_ids(tables.purchases(spark, data_dir))


def run_uniqueness_check(spark, data_dir):
    return uniqueness_check(tables.purchases(spark, data_dir), tables.people(spark, data_dir))


def run_drop_missing(spark, data_dir):
    return cleaning.drop_missing(tables.purchases(spark, data_dir))


def run_fill_quantity_constant(spark, data_dir):
    return fill_quantity_constant(tables.purchases(spark, data_dir))


def run_fill_title_from_id(spark, data_dir):
    return fill_title_from_id(tables.products(spark, data_dir))


def run_fill_quantity_mean(spark, data_dir):
    return fill_quantity_mean(tables.purchases(spark, data_dir))


def run_sign_profile(spark, data_dir):
    return total_sign_profile(tables.purchases(spark, data_dir))


def run_recode_source(spark, data_dir):
    return recode_people_source(tables.people(spark, data_dir))


def run_padded_key_join(spark, data_dir):
    return member_people(tables.read_table(spark, data_dir, "partner_members"), tables.people(spark, data_dir))


def run_unpivot_qualifications(spark, data_dir):
    return unpivot_qualifications(tables.read_table(spark, data_dir, "qualification_sheet"))


def run_completeness_rate(spark, data_dir):
    return purchase_completeness(tables.purchases(spark, data_dir))


def run_violation_rate(spark, data_dir):
    return negative_total_rate(tables.purchases(spark, data_dir))


def run_quality_report(spark, data_dir):
    return purchase_quality_report(tables.purchases(spark, data_dir))
