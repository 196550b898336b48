"""People who may be stored under several ids."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.operators.links import linked_groups
from retailfold.sources import tables


def plain_name(name: str) -> Column:
    """A name without differences of width, case and white space; in Arrow batches, as Spark has no Unicode normal forms."""

    def plain(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFKC").str.lower().str.split().str.join(" ")

    return F.pandas_udf(plain, "string")(name)


def near_names(names: DataFrame) -> DataFrame:
    """``a, b``: pairs of ``names`` (first, name) that inserting, deleting or replacing one character makes equal.

    Two such names become the same text when the right character is left out of one or both. So each
    name is looked up under itself and under itself less one character, which needs no comparison of all
    names with each other, and only those that meet are compared.

    The keys are many times the names, which the planner's estimate leaves out: they are merged, as a
    broadcast would pass all of them through the driver.
    """
    without = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    keys = F.array_distinct(F.transform(F.array_append(without, F.col("name")), lambda text: F.xxhash64(text)))
    keyed = names.select("first", "name", F.explode(keys).alias("key"))
    other = keyed.select(F.col("first").alias("b"), F.col("name").alias("other"), "key")
    met = keyed.join(other.hint("merge"), "key").where(F.col("first") < F.col("b"))
    return met.where(F.levenshtein("name", "other", 1) == 1).select(F.col("first").alias("a"), "b").distinct()


def duplicate_people(people: DataFrame, min_length: int = 12) -> DataFrame:
    """``person_id, group_id, people``: everyone whose name equals or nearly equals another person's, for review.

    Names are compared without regard to width, case and white space. Equal names link people, and so does
    one changed character if both names have ``min_length`` characters. Equal names are counted first and
    compared as one, so a common name makes no pairs. Groups include people linked through others.
    """
    persons = people.dropDuplicates(["id"]).select(F.col("id").alias("person_id"), plain_name("name").alias("name")).where("name <> ''")
    persons = tables.materialize(persons)
    names = tables.materialize(persons.groupBy("name").agg(F.min("person_id").alias("first"), F.count(F.lit(1)).alias("n")))
    groups = linked_groups(near_names(names.where(F.length("name") >= min_length)))
    grouped = names.join(groups, names["first"] == groups["node"], "left").select("name", "n", F.coalesce("group", "first").alias("group_id"))
    sizes = grouped.groupBy("group_id").agg(F.sum("n").alias("people")).where("people > 1")
    found = grouped.join(sizes, "group_id").select("name", "group_id", "people")
    # persons grow with the table, whatever size the planner takes from the compressed files
    return persons.join(found.hint("merge"), "name").select("person_id", "group_id", "people")


def run_duplicate_people(spark: SparkSession, data_dir: str, min_length: int = 12) -> DataFrame:
    return duplicate_people(tables.people(spark, data_dir), min_length)
