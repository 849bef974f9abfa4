"""Test conforming variant table and column names to the template. All pages are synthetic."""

from pageloom.operators.conform import conform_pages
from pageloom.operators.gold import build_entity
from pageloom.plans.silver import conform_to_template
from pageloom.sources.versioned import VersionedTable
from tests.builders import (
    SMALL_TEMPLATE,
    row_multiset,
    make_df,
    write_input_tables,
    links,
    number,
    page,
    prop,
    text,
    title,
)
from tests.watching import final_plan

DECLARED_COLUMNS = [
    ("Offers", "Name", "title", None, False),
    ("Offers", "Base_Salary", "number", None, False),
    ("Offers", "Role", "relation", "Roles", True),
    ("Levels", "Name", "title", None, False),
]


def test_first_rule_matching_property_of_expected_type_takes_precedence(
    spark, tmp_path
):
    exact = {"Base Salary": number(None), "base salary": number(1), "Name": title("A")}
    name_variants = {
        " base_salary\t": number(2),
        "BASE SALARY": number(3),
        "Offer": title("B"),
    }
    wrong_types = {"Base Salary": text("4"), "Name": text("C"), "ROLE": links()}
    wrong_types["Sum"] = prop("formula", 1)
    pages = [
        page("Offers", "exact", exact),
        page(" OFFERS\N{NO-BREAK SPACE}", "respelled", name_variants, workbook="v"),
        page("Offers", "retyped", wrong_types, workbook="u"),
        page("Offers", "unreadable", '{"Name":'),
        page("Offer", "unknown", exact, workbook="v"),
    ]
    data_dir = write_input_tables(
        tmp_path / "in", table_pages=pages * 2, entity_columns=DECLARED_COLUMNS
    )
    values = conform_to_template(spark, data_dir, str(tmp_path))
    columns = ("page_id", "matched_by", "found_name", "text_value", "number_value")
    assert row_multiset(values, *columns) == {
        ("exact", "exact", "Base Salary", None, None): 1,
        ("exact", "exact", "Name", "A", None): 1,
        ("respelled", "spelling", "BASE SALARY", None, 3.0): 1,
        ("respelled", "title", "Offer", "B", None): 1,
        ("retyped", "none", None, None, None): 2,
        ("unreadable", "none", None, None, None): 2,
    }

    offers, levels, names = (
        VersionedTable(spark, f"{tmp_path}/conformed/{name}").read()
        for name in ("tables/Offers", "tables/Levels", "names")
    )
    assert (
        dict(offers.dtypes).items() >= {"Base_Salary": "double", "id": "string"}.items()
    )
    assert "Role" not in offers.columns and levels.isEmpty()
    reported = names.filter("workbook_id != 'w' AND found_name IS NOT NULL")
    assert set(
        row_multiset(
            reported, "workbook_id", "about", "found_name", "matched_by", "pages"
        )
    ) == {
        ("v", "table", " OFFERS\N{NO-BREAK SPACE}", "spelling", 1),
        ("v", "table", "Offer", "none", 1),
        ("v", "column", "BASE SALARY", "spelling", 1),
        ("v", "column", "Offer", "title", 1),
        ("v", "property", " base_salary\t", "none", 1),
        ("u", "column", "ROLE", "spelling", 1),
        *(
            ("u", "property", name, "none", 1)
            for name in ("Base Salary", "Name", "Sum")
        ),
    }


def test_conform_parses_once_without_shuffle_and_feeds_gold_layer(spark):
    pages = [
        page("companies ", "firm", {"Employer": title("Firm")}),
        page("JOBS", "job", {"company": links("firm")}),
    ]
    tables = {name: table.fields for name, table in SMALL_TEMPLATE.items()}
    conformed = conform_pages(make_df(spark, "table_pages", pages), tables)
    plan = final_plan(conformed)
    assert plan.count("from_json(") == 1 and "Exchange" not in plan
    jobs = build_entity(conformed, "Jobs", SMALL_TEMPLATE)
    assert row_multiset(jobs, "JobsID", "CompaniesName") == {("job", "Firm"): 1}
