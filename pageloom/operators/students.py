"""Flatten student pages and map workbooks to the students who own them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pageloom.operators.joins import skew_join
from pageloom.operators.pages import decode_pages, typed_columns_sql
from pageloom.template import STUDENT_FIELDS

OWNER_COLUMNS = ["StudentUniversalID", "StudentName"]


def flatten_students(students: DataFrame) -> DataFrame:
    """Deduplicate students by ``student_id`` and decode their declared columns."""
    decoded = decode_pages(students.dropDuplicates(["student_id"]))
    return decoded.selectExpr(
        "student_id",
        "created_time",
        "last_edited_time",
        *typed_columns_sql(STUDENT_FIELDS),
    )


def get_workbook_owners(students: DataFrame) -> DataFrame:
    """Return one row per student and Workbooks item, or one with a null ``workbook_id`` if none."""
    return flatten_students(students).selectExpr(
        "student_id",
        "Universal_ID AS StudentUniversalID",
        "Name AS StudentName",
        "explode_outer(Workbooks) AS workbook_id",
    )


def with_owners(df: DataFrame, owners: DataFrame, how: str = "left") -> DataFrame:
    """Join on ``workbook_id`` to add the owner's id and name, repeating each row per owner."""
    return skew_join(
        df, owners.select("workbook_id", *OWNER_COLUMNS), "workbook_id", how
    )
