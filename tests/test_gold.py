"""Test denormalization on a workbook small enough to verify its gold rows by hand."""

from graphlib import CycleError

import pyarrow.compute as pc
import pytest

from pageloom.model import (
    Field,
    InheritJoin,
    LookupJoin,
    Table,
    get_max_join_depth,
    make_template,
)
from pageloom.operators.added_properties import build_gold_with_added_properties
from pageloom.operators.fanout import forecast_role_rows
from pageloom.operators.gold import build_entity, build_gold, prefix_columns
from pageloom.plans.gold import (
    build_gold_all_properties,
    build_gold_table,
    gold_domains,
)
from pageloom.sources.tables import read_table
from pageloom.template import NAME, TEMPLATE
from tests import builders as b
from tests.builders import row_multiset, links, page, text, title
from tests.duck import run_statement


def named(table_name, page_id, workbook="w", **properties):
    return page(
        table_name,
        page_id,
        {"Name": title(page_id.upper()), **properties},
        workbook=workbook,
    )


DOMAINS = [
    named("Domains", "a"),
    named("Domains", "b", Parents=links("a")),
    named("Domains", "c", Parents=links("a", "b", "a")),
    named("Domains", "d", Parents=links("unknown")),
]
WORKBOOK_PAGES = [
    *DOMAINS,
    named("Companies", "c1"),
    named("Companies", "c2", workbook="unowned"),
    named("People", "kim", Affiliated_Companies=links("c1", "c2")),
    named("Functional Units", "unit"),
    named("Market Compensation", "pay", Market_Base=b.number(100)),
    page("Locations", "here", {"City": title("Oslo")}),
    named("Interview Rounds", "final"),
    named("Exercises", "drill", workbook="shared"),
    page(
        "Roles",
        "role",
        {
            "Title": title("Engineer"),
            "Company": links("c1", "c2", "gone"),
            "Domain": links("c"),
            "Location": links("here"),
            "Functional Unit": links("unit"),
            "Market Compensation": links("pay"),
            "Recruiters": links("kim"),
        },
    ),
    page("Roles", "rooted", {"Domain": links("a"), "Level": links("c1")}),
    named("Requirements", "need", Roles_Satisfying=links("role")),
    named("Offers", "offer", workbook="unowned", Role=links("role")),
    named("Interviews", "talk", Interviewers=links("kim"), Round=links("final")),
]


@pytest.fixture(scope="module")
def gold(spark):
    owners_df = b.make_owners_df(
        spark, b.student("ann", "w", "shared"), b.student("bo", "shared")
    )
    gold_table = build_gold(
        b.make_silver_df(spark, WORKBOOK_PAGES), owners_df
    ).toArrow()
    return lambda entity, *columns: row_multiset(
        gold_table.filter(pc.field("entity") == entity), *columns
    )


def test_domains_without_known_parent_are_excluded(gold):
    pairs = gold("Domains", "DomainName", "ParentDomainName")
    assert pairs == {("B", "A"): 1, ("C", "A"): 2, ("C", "B"): 1}


def test_keep_roots_includes_root_domains(spark, tmp_path):
    domains_df = gold_domains(
        spark, b.write_input_tables(tmp_path, table_pages=DOMAINS), keep_roots=True
    )
    assert {("A", None), ("D", None)} < set(
        row_multiset(domains_df, "DomainName", "ParentDomainName")
    )


def test_role_has_one_row_per_company_and_distinct_parent_domain(gold):
    companies = [("c1", "C1"), ("c2", "C2"), ("gone", None)]
    expected = {
        ("role", *company, parent): 1 for company in companies for parent in "AB"
    }
    expected["rooted", None, None, None] = 1
    assert (
        gold("Roles", "RolesID", "Company", "CompaniesName", "ParentDomainName")
        == expected
    )


def test_lookup_joins_add_no_rows_and_match_only_their_target_table(gold):
    columns = [
        "City",
        "FunctionalUnitsName",
        "Market_Base",
        "RecruiterName",
        "DomainName",
        "LevelsID",
    ]
    assert gold("Roles", *columns) == {
        ("Oslo", "UNIT", 100, "KIM", "C", None): 6,
        (None,) * 6: 1,
    }


def test_offer_inherits_role_rows_but_requirement_does_not(gold):
    assert gold("Offers", "Title", "workbook_id") == {("Engineer", "unowned"): 6}
    assert gold("Requirements", "RolesSatisfyingTitle") == {("Engineer",): 1}


def test_interview_has_one_row_per_interviewer_company(gold):
    rows = gold(
        "Interviews", "PeopleName", "AffiliatedCompanyName", "InterviewRoundsName"
    )
    assert rows == {("KIM", "C1", "FINAL"): 1, ("KIM", "C2", "FINAL"): 1}


def test_rows_appear_once_per_owner_or_once_if_unowned(gold):
    assert gold("Exercises", "StudentUniversalID") == {("0ann",): 1, ("0bo",): 1}
    assert gold("Companies", "CompaniesID", "StudentName") == {
        ("c1", "ann"): 1,
        ("c2", None): 1,
    }


def test_market_compensation_is_lookup_only(gold):
    assert not gold("MarketCompensation", "entity")


def test_role_spanning_multiple_shards_keeps_all_combinations(spark):
    twelve_links = links(*map(str, range(12)))
    relations = ["Company", "Contacts", "Hiring_Manager", "Recruiters"]
    pages = [
        page(
            "Roles",
            "role",
            {"Domain": links("c"), **dict.fromkeys(relations, twelve_links)},
        ),
        named("Offers", "offer", Role=links("role")),
        named("People", "7"),
    ]
    silver_df = b.make_silver_df(spark, DOMAINS + pages)
    offers = build_entity(silver_df, "Offers").toArrow()
    assert (
        offers.num_rows
        == len(row_multiset(offers, *relations, "ParentDomainName"))
        == 2 * 12**4
    )
    assert row_multiset(offers, "RecruiterName")["7",] == 2 * 12**3
    forecast_df = forecast_role_rows(silver_df, b.make_owners_df(spark))
    assert row_multiset(forecast_df, "combinations", "gold_rows") == {
        (12**4, 2 * 12**4): 1
    }


def test_build_raises_when_role_exceeds_fanout_limit(spark, tmp_path):
    data_dir = b.write_input_tables(
        tmp_path, table_pages=WORKBOOK_PAGES, students=[b.student("ann", "w")]
    )
    with pytest.raises(ValueError, match="role role would get more than 5"):
        build_gold_table(spark, data_dir, refuse_above=5)


def test_rejects_duplicate_gold_column_names(spark):
    with pytest.raises(ValueError, match="not distinct"):
        prefix_columns(
            b.make_df(spark, "`Q&A` string, QA string", []), TEMPLATE["Roles"]
        )


def test_template_matches_declared_sample_columns(spark, samples):
    declared_columns = row_multiset(
        read_table(spark, str(samples / "sf0.001"), "entity_columns")
    )
    assert set(declared_columns) == {
        (table.name, column.name, column.kind, column.target, column.dropped)
        for table in TEMPLATE.values()
        for column in table.fields
    }
    assert get_max_join_depth(TEMPLATE) == 3


@pytest.mark.parametrize(
    ("target", "join", "error"),
    [
        ("Typo", InheritJoin(), ValueError),
        ("A", LookupJoin({"Nme": "N"}), ValueError),
        ("A", InheritJoin(), CycleError),
    ],
)
def test_rejects_invalid_template(target, join, error):
    with pytest.raises(error):
        make_template(Table("A", (NAME, Field("Other", "relation", target, join))))


SHOP_TEMPLATE = make_template(
    Table(
        "Shops",
        (NAME, Field("Size", "number"), Field("Items", "relation", dropped=True)),
    ),
    Table("Items", (NAME, Field("Shop", "relation", "Shops", InheritJoin()))),
)


def added_gold_values(spark, **more):
    shop = {
        "Size": text("big"),
        "Score": b.number(2),
        "URL": text("upper"),
        "Items": links("i"),
    }
    item = {
        "Shop": links("s"),
        "Score": links("x"),
        "Url": text("mixed"),
        "id": text("mine"),
    }
    item |= {"Q&A": text("with"), "QA": b.prop("checkbox", True), **more}
    silver_df = b.make_silver_df(
        spark, [named("Shops", "s", **shop), named("Items", "i", **item)]
    )
    dropped_df = b.make_df(
        spark, "entity_columns", [("Shops", "Items", "relation", "Items", True)]
    )
    gold_table = build_gold_with_added_properties(
        silver_df, b.make_owners_df(spark), dropped_df, SHOP_TEMPLATE
    ).toArrow()
    added_columns = gold_table.column_names[
        gold_table.column_names.index("StudentName") + 1 :
    ]
    return {
        row["entity"]: {
            name: row[name] for name in added_columns if row[name] is not None
        }
        for row in gold_table.to_pylist()
    }


def test_added_properties_get_aligned_names_and_types(spark):
    assert added_gold_values(spark) == {
        "Shops": {"Score": "2.0", "Size_retyped": "big", "URL": "upper"},
        "Items": {
            "QA": "with",
            "QA_2": True,
            "Score": '["x"]',
            "Url_2": "mixed",
            "id": "mine",
            "Shops_Score": 2.0,
            "Shops_Size_retyped": "big",
            "Shops_URL": "upper",
        },
    }


def test_added_properties_have_no_column_limit(spark):
    properties = {f"c{n}": b.number(n) for n in range(2100)}
    item = added_gold_values(spark, **properties)["Items"]
    assert [item[name] for name in properties] == list(range(2100))


def test_added_properties_preserve_template_columns_in_sample_data(spark, samples):
    wide_gold = build_gold_all_properties(spark, str(samples / "sf0.001")).toArrow()
    template_gold = run_statement("build_gold_table", samples / "sf0.001")
    assert row_multiset(wide_gold, *template_gold.column_names) == row_multiset(
        template_gold
    )
    gold_items = wide_gold.filter(pc.field("entity") == "ActionItems")
    silver_items = run_statement("silver_action_items", samples / "sf0.001")
    assert set(row_multiset(gold_items, "ActionItemsID", "Priority")) == set(
        row_multiset(silver_items, "id", "Priority")
    )
