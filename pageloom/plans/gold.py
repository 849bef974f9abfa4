"""Jobs that denormalize the current pages into gold rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pageloom.functions.names import table_token_column
from pageloom.functions.text import join_items
from pageloom.model import Field, LookupJoin
from pageloom.operators import gold
from pageloom.operators.added_properties import build_gold_with_added_properties
from pageloom.operators.fanout import forecast_role_rows
from pageloom.operators.joins import lookup_join
from pageloom.operators.pages import (
    FlatTables,
    decode_pages,
    merge_pages,
    keep_properties_for_tables,
)
from pageloom.operators.relations import explode_combinations
from pageloom.operators.staleness import Dependencies, page_uses
from pageloom.operators.students import OWNER_COLUMNS, with_owners
from pageloom.plans.inputs import (
    read_current_pages,
    read_flat_table,
    read_gold,
    read_owners,
    read_silver,
    read_tagged_pages,
)
from pageloom.sources.json_lines import write_json_lines
from pageloom.sources.scratch import materialize, output_path
from pageloom.sources.tables import read_table
from pageloom.template import ENTITIES, NAME, TEMPLATE

FANOUT_LIMIT = 100


def build_gold_table(
    spark: SparkSession, data_dir: str, refuse_above: int = 0
) -> DataFrame:
    """Union the gold rows of all nineteen entities, repeating each row per workbook owner.

    If ``refuse_above`` is set, fail fast when any role would fan out to more rows than that.
    """
    if refuse_above:
        forecast = gold_fanout_forecast(spark, data_dir, refuse_above)
        if role := forecast.filter("over_limit").first():
            raise ValueError(
                f"role {role.role_id} would get more than {refuse_above} gold rows"
            )
    return _join_assigners(read_gold(spark, data_dir))


def export_gold_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the gold table as gzipped JSON lines, including nulls, for loading into a warehouse."""
    path = output_path(spark, out_dir, "gold_export")
    return _join_assigners(
        write_json_lines(read_gold(spark, data_dir), path, compress=True)
    )


def build_gold_all_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table with an extra column for every property that owners added."""
    gold_df = build_gold_with_added_properties(
        read_silver(spark, data_dir),
        materialize(read_owners(spark, data_dir)),
        read_table(spark, data_dir, "entity_columns"),
    )
    return _join_assigners(gold_df)


def gold_plain_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prefix the columns of the eleven entities that have no relations and union them."""
    return _join_assigners(gold.build_plain_entities(read_silver(spark, data_dir)))


def gold_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the thirteen relations of each role and join the referenced pages."""
    return gold.build_entity(read_silver(spark, data_dir), "Roles")


def gold_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each offer to every gold row of its role."""
    return gold.build_entity(read_silver(spark, data_dir), "Offers")


def gold_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize interviews with their interviewers, retrospectives and interview round."""
    return gold.build_entity(read_silver(spark, data_dir), "Interviews")


def gold_requirements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize requirements with the roles and companies that satisfy them."""
    requirements = gold.build_entity(read_silver(spark, data_dir), "Requirements")
    company_cols = ["CompaniesID", "CompaniesSatisfyingName"]
    return requirements.select(*requirements.drop(*company_cols).columns, *company_cols)


def gold_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person and affiliated company."""
    return gold.build_entity(read_silver(spark, data_dir), "People")


def gold_domains(
    spark: SparkSession, data_dir: str, keep_roots: bool = False
) -> DataFrame:
    """Join domains to their parents, dropping those with no known parent unless ``keep_roots``."""
    domains = TEMPLATE["Domains"]
    (parents_field,) = domains.joins
    parents_field = replace(
        parents_field, join=replace(parents_field.join, required=not keep_roots)
    )
    template = {domains.name: replace(domains, fields=(NAME, parents_field))}
    return gold.build_entity(read_silver(spark, data_dir), domains.name, template)


def gold_behavioral_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per behavioral problem and pattern."""
    return gold.build_entity(read_silver(spark, data_dir), "Behavioral Problems")


def gold_question_retrospectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per retrospective and pair of equivalent behavioral and coding problems."""
    return gold.build_entity(read_silver(spark, data_dir), "Question Retrospectives")


def gold_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with their gold column names."""
    return gold.build_entity(read_silver(spark, data_dir), "Companies")


def gold_resumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give Resumes & Profiles under their gold column names, which leave the ampersand out."""
    return gold.build_entity(read_silver(spark, data_dir), "Resumes & Profiles")


def retrospectives_with_problem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the name of the equivalent behavioral problem for each question retrospective."""
    problem_field = Field(
        "Behavioral_Problem_Equivalent",
        "relation",
        "Behavioral Problems",
        LookupJoin(
            {"id": "BehavioralProblemsID", "Name": "BehavioralProblemEquivalent"}
        ),
    )
    table = replace(TEMPLATE["Question Retrospectives"], fields=(NAME, problem_field))
    template = {**TEMPLATE, table.name: table}
    return gold.build_entity(read_silver(spark, data_dir), table.name, template)


def people_optional_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join people to their companies, keeping the notes of both, and to a location if present.

    The template has no Location column for People, so that lookup is reported and skipped.
    """
    notes_field = Field("Notes", "rich_text")
    tables = FlatTables(
        read_silver(spark, data_dir),
        {
            "People": [*TEMPLATE["People"].kept_fields, notes_field],
            "Companies": [NAME, notes_field],
            "Locations": TEMPLATE["Locations"].pick("City"),
        },
    )
    people = tables["People"].selectExpr(
        "id AS PeopleID",
        "workbook_id",
        "Name AS PeopleName",
        "Notes",
        "Affiliated_Companies",
    )
    companies = tables["Companies"].selectExpr(
        "id AS CompaniesID", "Name AS CompaniesName", "Notes"
    )
    locations = tables["Locations"].selectExpr("id AS LocationsID", "City")

    df = explode_combinations(people, "Affiliated_Companies")
    df = lookup_join(
        df, companies, "Affiliated_Companies", "CompaniesID", optional=True
    )
    return lookup_join(df, locations, "Location", "LocationsID", optional=True)


def student_action_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each student's action items as JSON lines, dropping those with a null name."""
    items = gold.format_times(read_flat_table(spark, data_dir, "Action Items"))
    owned_items = with_owners(
        items.dropna(subset=["Name"]), read_owners(spark, data_dir), "inner"
    )
    export_df = owned_items.select(
        *OWNER_COLUMNS, "workbook_id", *items.drop("workbook_id").columns
    )
    path = output_path(spark, out_dir, "student_action_items")
    return _join_assigners(write_json_lines(export_df, path))


def gold_fanout_forecast(
    spark: SparkSession, data_dir: str, limit: int = FANOUT_LIMIT
) -> DataFrame:
    """Forecast each role's gold row count without building gold, flagging any over ``limit``."""
    forecast = forecast_role_rows(
        read_silver(spark, data_dir), read_owners(spark, data_dir)
    )
    return forecast.selectExpr(
        "*", f"coalesce(gold_rows > {limit}, true) AS over_limit"
    )


def gold_pages_to_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gold pages invalidated by landed edits, directly or through their lookups."""
    tables_with_joins = [table.name for table in TEMPLATE.values() if table.joins]
    stored = keep_properties_for_tables(
        read_table(spark, data_dir, "table_pages"), tables_with_joins
    )
    landed = keep_properties_for_tables(
        read_tagged_pages(spark, data_dir), tables_with_joins
    )
    merged = decode_pages(merge_pages(stored, landed))
    page_deps = materialize(page_uses(merged, TEMPLATE, "workbook_id", "changed"))
    stale = Dependencies(page_deps).stale_pages(
        page_deps.filter("changed").drop("changed", "uses")
    )
    return stale.select(
        table_token_column("table_name").alias("entity"),
        "page_id",
        "workbook_id",
        "hops",
    ).filter(col("entity").isin(*ENTITIES))


def companies_without_back_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver Companies table without the back-reference columns that gold drops."""
    companies = read_flat_table(spark, data_dir, "Companies")
    return gold.drop_back_links(companies, TEMPLATE["Companies"])


def domain_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected, deduplicated lookup table for a role's Domain relation."""
    return gold.build_lookup(read_silver(spark, data_dir), "Roles", "Domain")


def role_company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per role and linked company, with a null company for roles that have none."""
    roles = read_flat_table(spark, data_dir, "Roles").select(
        "id", "workbook_id", "Company"
    )
    return explode_combinations(roles, "Company")


def role_people_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of contact, hiring manager and recruiter for each role."""
    relation_cols = ["Contacts", "Hiring_Manager", "Recruiters"]
    roles = read_flat_table(spark, data_dir, "Roles").select(
        "id", "workbook_id", *relation_cols
    )
    return explode_combinations(roles, *relation_cols)


def page_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per current page and owning student, with nulls for unowned pages."""
    pages = read_current_pages(spark, data_dir).select(
        "workbook_id", "table_name", "page_id"
    )
    return with_owners(pages, read_owners(spark, data_dir))


def page_gold_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current page's created and last-edited timestamps in the gold format."""
    pages = gold.format_times(read_current_pages(spark, data_dir))
    return pages.select("table_name", "page_id", "created_time", "last_edited_time")


def _join_assigners(df: DataFrame) -> DataFrame:
    return df.withColumn("Assigned_By", join_items("Assigned_By"))
