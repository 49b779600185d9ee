"""Keyed ``people`` table jobs: scans, upserts, surname lookups and postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trivet.operators.keyed import build_index, upsert_rows
from trivet.session import new_output_dir
from trivet.sources.keyed import write_keyed
from trivet.sources.tables import read_table

PEOPLE_COLUMNS = ["fname", "lname"]


def apply_people_writes(people: DataFrame, writes: DataFrame) -> DataFrame:
    """The people table after a batch of inserts (see :func:`upsert_rows`)."""
    return upsert_rows(people, writes, "user_id", PEOPLE_COLUMNS, "write_seq")


def store_people(people: DataFrame, writes: DataFrame, path: str) -> DataFrame:
    """Write the people table after the writes as a new table keyed by ``user_id``.

    The input table is only read; the result goes to a folder that must not
    exist yet.  Returns the written table.
    """
    write_keyed(apply_people_writes(people, writes), path, ["user_id"])
    return people.sparkSession.read.parquet(path).select("user_id", "fname", "lname")


def people_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    """Apply ``people_writes`` to ``people`` and write the result as a new keyed table."""
    out = new_output_dir(spark, "people")
    return store_people(read_table(spark, root, "people"), read_table(spark, root, "people_writes"), f"{out}/people")


def people_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every row of the people table."""
    return read_table(spark, root, "people").select("user_id", "fname", "lname")


def people_by_lname(spark: SparkSession, root: str, lname: str = "halden") -> DataFrame:
    """People with an exact surname after the batch of inserts."""
    result = apply_people_writes(read_table(spark, root, "people"), read_table(spark, root, "people_writes"))
    return result.where(F.col("lname") == F.lit(lname))


def people_lname_index(spark: SparkSession, root: str) -> DataFrame:
    """Surname-to-user postings over the people table."""
    return build_index(read_table(spark, root, "people"), "user_id", "lname")


# ---------------------------------------------------------------- the same results in DuckDB SQL, for tests

PEOPLE_UPSERT_SQL = """
WITH w AS (SELECT * FROM people_writes),
f AS (SELECT user_id, fname FROM (SELECT user_id, fname, row_number() OVER (PARTITION BY user_id ORDER BY write_seq DESC) r
      FROM w WHERE list_contains(listed, 'fname')) WHERE r = 1),
l AS (SELECT user_id, lname FROM (SELECT user_id, lname, row_number() OVER (PARTITION BY user_id ORDER BY write_seq DESC) r
      FROM w WHERE list_contains(listed, 'lname')) WHERE r = 1),
k AS (SELECT user_id FROM people UNION SELECT user_id FROM w)
SELECT k.user_id,
       CASE WHEN f.user_id IS NOT NULL THEN f.fname ELSE p.fname END AS fname,
       CASE WHEN l.user_id IS NOT NULL THEN l.lname ELSE p.lname END AS lname
FROM k LEFT JOIN people p ON k.user_id = p.user_id LEFT JOIN f ON k.user_id = f.user_id LEFT JOIN l ON k.user_id = l.user_id
"""

PEOPLE_SCAN_SQL = "SELECT user_id, fname, lname FROM people"

PEOPLE_BY_LNAME_SQL = f"SELECT * FROM ({PEOPLE_UPSERT_SQL}) WHERE lname = 'halden'"

PEOPLE_LNAME_INDEX_SQL = "SELECT lname AS term, user_id FROM people WHERE lname IS NOT NULL"
