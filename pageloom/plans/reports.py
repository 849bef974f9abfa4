"""Reports on the students' job searches.

These reports count pages, so they read from silver: in gold, fan-out on list columns would inflate
the counts. Pages are aggregated per workbook before the join to students, so a shared workbook
adds only one row per owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lower,
    row_number,
    substring,
    when,
)

from pageloom.functions.text import trim
from pageloom.operators.joins import skew_join
from pageloom.operators.pages import (
    FlatTables,
    decode_pages,
    flatten_to_sparse_table,
    get_latest_pages,
    keep_properties_for_tables,
)
from pageloom.operators.relations import explode_distinct_links
from pageloom.operators.students import flatten_students
from pageloom.plans.inputs import get_declared_fields, read_flat_table, read_flat_tables
from pageloom.sources.tables import read_table

REPORT_DAY = "2024-06-03"
TOP_N_ROLES = 3


def student_target_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the roles each student is pursuing at each company."""
    tables = read_flat_tables(
        spark, data_dir, {"Roles": ["Company"], "Companies": ["Name"]}
    )
    role_counts = (
        explode_distinct_links(tables["Roles"], "Company", "CompaniesID")
        .groupBy("workbook_id", "CompaniesID")
        .agg(count("*").alias("roles"), F.max("last_edited_time").alias("edited"))
    )
    companies = tables["Companies"].selectExpr(
        "id AS CompaniesID", "Name AS CompaniesName"
    )
    company_counts = skew_join(role_counts, companies, "CompaniesID")
    return (
        skew_join(
            _read_student_workbooks(spark, data_dir), company_counts, "workbook_id"
        )
        .groupBy("student_id", "CompaniesID", "StudentName", "CompaniesName")
        .agg(F.sum("roles").alias("roles"), F.max("edited").alias("latest_role_edit"))
    )


def student_search_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each student's search, from roles through interviews to accepted offers."""
    columns = {
        "Roles": [],
        "Interviews": ["Outcome"],
        "Offers": ["Accepted", "Base_Salary"],
    }
    metrics = {
        "roles": "table_name = 'Roles'",
        "interviews": "table_name = 'Interviews'",
        "passed_interviews": "Outcome = 'Passed'",
        "offers": "table_name = 'Offers'",
        "accepted_offers": "Accepted",
    }
    stored_pages = read_table(spark, data_dir, "table_pages")
    pages = get_latest_pages(
        keep_properties_for_tables(stored_pages, ["Interviews", "Offers"])
    )
    workbook_stats = (
        flatten_to_sparse_table(decode_pages(pages), get_declared_fields(columns))
        .groupBy("workbook_id")
        .agg(
            *(
                expr(f"count_if({condition}) AS {name}")
                for name, condition in metrics.items()
            ),
            F.max("Base_Salary").alias("best_salary"),
        )
    )
    return (
        skew_join(
            _read_student_workbooks(spark, data_dir),
            workbook_stats,
            "workbook_id",
            "left",
        )
        .groupBy("student_id", "Cohort")
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metrics),
            F.max("best_salary").alias("best_salary"),
        )
    )


def offers_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each offer's base salary with the mean market pay recorded for its role."""
    columns = {
        "Offers": ["Base_Salary", "Role"],
        "Roles": ["Title", "Market_Compensation"],
        "Market Compensation": ["Market_Base"],
    }
    tables = read_flat_tables(spark, data_dir, columns)
    roles = tables["Roles"].selectExpr("id AS role_id", "Title")
    roles_with_pay = roles.join(compute_market_pay(tables), "role_id", "left")
    offers = explode_distinct_links(tables["Offers"], "Role", "role_id")
    return skew_join(offers, roles_with_pay, "role_id").selectExpr(
        "id AS offer_id",
        "role_id",
        "workbook_id",
        "Title",
        "Base_Salary",
        "coalesce(quotes, 0) AS quotes",
        "market_base",
        "Base_Salary / market_base AS pay_ratio",
    )


def compute_market_pay(tables: FlatTables) -> DataFrame:
    """Return the count and mean of positive pay quotes per role, omitting roles with none."""
    quotes = (
        tables["Market Compensation"]
        .filter("Market_Base > 0")
        .select("id", "Market_Base")
    )
    roles = tables["Roles"].selectExpr("id AS role_id", "Market_Compensation")
    return (
        skew_join(
            explode_distinct_links(roles, "Market_Compensation", "id"), quotes, "id"
        )
        .groupBy("role_id")
        .agg(count("*").alias("quotes"), avg("Market_Base").alias("market_base"))
    )


def best_fitting_roles(
    spark: SparkSession, data_dir: str, top_n: int = TOP_N_ROLES
) -> DataFrame:
    """Return each workbook's top N roles, ranked by the number of its requirements they satisfy.

    A link counts whether the role lists the requirement or the requirement lists the role.
    """
    columns = {
        "Roles": ["Title", "Requirements_Satisfied_by_Role"],
        "Requirements": ["Roles_Satisfying"],
    }
    tables = read_flat_tables(spark, data_dir, columns)
    roles = tables["Roles"].withColumnRenamed("id", "role_id")
    requirements = tables["Requirements"].withColumnRenamed("id", "requirement_id")
    role_key = ["workbook_id", "role_id"]
    requirement_key = ["workbook_id", "requirement_id"]

    role_links = explode_distinct_links(
        roles, "Requirements_Satisfied_by_Role", "requirement_id"
    )
    role_links = skew_join(role_links, requirements, requirement_key, "left_semi")
    requirement_links = explode_distinct_links(
        requirements, "Roles_Satisfying", "role_id"
    )
    scores = (
        role_links.unionByName(requirement_links, allowMissingColumns=True)
        .groupBy(*role_key)
        .agg(count_distinct("requirement_id").alias("satisfied"))
    )
    rank_window = Window.partitionBy("workbook_id").orderBy(
        desc("satisfied"), "role_id"
    )
    top_roles = (
        scores.join(roles.select(*role_key, "Title"), role_key)
        .withColumn("fit_rank", row_number().over(rank_window))
        .filter(col("fit_rank") <= top_n)
    )
    requirement_counts = requirements.groupBy("workbook_id").agg(
        count("*").alias("requirements")
    )
    return top_roles.join(requirement_counts, "workbook_id").selectExpr(
        "workbook_id",
        "fit_rank",
        "role_id",
        "Title",
        "satisfied",
        "satisfied / requirements AS coverage",
    )


def action_items_by_assigner(
    spark: SparkSession, data_dir: str, today: str = REPORT_DAY
) -> DataFrame:
    """Count open and overdue action items per assigning coach."""
    items = read_flat_table(spark, data_dir, "Action Items")
    is_open = expr("NOT Done <=> true")
    due_day = substring("Due_Date", 1, len("YYYY-MM-DD"))
    overdue_day = when(is_open & (due_day < today), due_day)
    return (
        explode_distinct_links(items, "Assigned_By", "assigner")
        .filter("assigner IS NOT NULL")
        .groupBy("assigner")
        .agg(
            count("*").alias("assigned_items"),
            count_distinct("workbook_id").alias("workbooks"),
            count_if(is_open).alias("open_items"),
            count(overdue_day).alias("overdue_items"),
            F.min(overdue_day).alias("oldest_due_day"),
        )
    )


def company_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count roles, interviews and offers per normalized company name, across all workbooks."""
    columns = {
        "Companies": ["Name"],
        "Roles": ["Company"],
        "Interviews": ["Role"],
        "Offers": ["Role"],
    }
    tables = read_flat_tables(spark, data_dir, columns)
    companies = (
        tables["Companies"]
        .select("id", "workbook_id", lower(trim("Name")).alias("company_key"))
        .filter("company_key != ''")
    )
    company_links = explode_distinct_links(
        tables["Roles"].selectExpr("id AS role_id", "Company"), "Company", "id"
    )
    roles = (
        skew_join(company_links, companies, "id")
        .select("role_id", "company_key")
        .distinct()
    )
    role_links = explode_distinct_links(
        tables.rows.select("table_name", "id", "Role"), "Role", "role_id"
    )

    # Use long format (one row per company and entity) so one aggregation computes all five counts.
    company_entities = (
        companies.selectExpr(
            "company_key",
            "stack(2, 'Companies', id, 'Workbooks', workbook_id) AS (sort, id)",
        )
        .union(roles.selectExpr("company_key", "'Roles'", "role_id"))
        .union(
            skew_join(role_links, roles, "role_id").select(
                "company_key", "table_name", "id"
            )
        )
    )
    return (
        company_entities.distinct()
        .groupBy("company_key")
        .agg(
            expr("count_if(sort = 'Companies') AS company_pages"),
            expr("count_if(sort = 'Workbooks') AS workbooks"),
            expr("count_if(sort = 'Roles') AS roles"),
            expr("count_if(sort = 'Interviews') AS interviews"),
            expr("count_if(sort = 'Offers') AS offers"),
        )
    )


def interview_round_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pass rates and preparation time by cohort and interview round."""
    columns = {
        "Interviews": ["Outcome", "Prep_Hours", "Round"],
        "Interview Rounds": ["Name"],
    }
    tables = read_flat_tables(spark, data_dir, columns)
    rounds = (
        tables["Interview Rounds"]
        .selectExpr("id AS round_id", "Name AS round_name")
        .dropna()
    )
    workbook_stats = (
        skew_join(
            explode_distinct_links(tables["Interviews"], "Round", "round_id"),
            rounds,
            "round_id",
        )
        .select("id", "workbook_id", "round_name", "Outcome", "Prep_Hours")
        .distinct()
        .groupBy("workbook_id", "round_name")
        .agg(
            expr("count(*) AS interviews"),
            expr("count_if(Outcome = 'Passed') AS passed"),
            expr("count_if(Outcome = 'Failed') AS failed"),
            expr("sum(Prep_Hours) AS hours"),
            expr("count(Prep_Hours) AS timed"),
        )
    )
    cohorts = (
        _read_student_workbooks(spark, data_dir)
        .select("workbook_id", "Cohort")
        .dropna()
    )
    return (
        skew_join(workbook_stats, cohorts.distinct(), "workbook_id")
        .groupBy("Cohort", "round_name")
        .agg(
            expr("sum(interviews) AS interviews"),
            expr("sum(passed) AS passed"),
            expr("sum(failed) AS failed"),
            expr("try_divide(sum(passed), sum(passed + failed)) AS pass_rate"),
            expr("try_divide(sum(hours), sum(timed)) AS mean_prep_hours"),
        )
    )


def behavioral_pattern_practice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each behavioral pattern came up in interviews, and its mean self-rating."""
    columns = {
        "Behavioral Patterns": ["Name"],
        "Behavioral Problems": ["Pattern"],
        "Question Retrospectives": ["Self_Rating", "Behavioral_Problem_Equivalent"],
    }
    tables = read_flat_tables(spark, data_dir, columns)
    problems = explode_distinct_links(
        tables["Behavioral Problems"].selectExpr("id AS problem_id", "Pattern"),
        "Pattern",
        "pattern_id",
    )
    retrospectives = explode_distinct_links(
        tables["Question Retrospectives"], "Behavioral_Problem_Equivalent", "problem_id"
    )
    practice_stats = (
        skew_join(retrospectives, problems, "problem_id")
        .select("pattern_id", "id", "Self_Rating")
        .distinct()
        .groupBy("pattern_id")
        .agg(
            count("*").alias("retrospectives"), avg("Self_Rating").alias("mean_rating")
        )
    )
    problem_counts = problems.groupBy("pattern_id").agg(count("*").alias("problems"))
    return (
        tables["Behavioral Patterns"]
        .selectExpr("id AS pattern_id", "workbook_id", "Name AS pattern_name")
        .join(problem_counts, "pattern_id", "left")
        .join(practice_stats, "pattern_id", "left")
        .fillna(0, ["problems", "retrospectives"])
    )


def _read_student_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per student and distinct workbook, with a null workbook if they own none."""
    return flatten_students(read_table(spark, data_dir, "students")).selectExpr(
        "student_id",
        "Name AS StudentName",
        "Cohort",
        "explode_outer(array_distinct(Workbooks)) AS workbook_id",
    )
