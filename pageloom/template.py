"""The job-search workbook template: fixed titles, twenty table schemas and their gold joins."""

from __future__ import annotations

from pageloom.model import (
    Field,
    InheritJoin,
    Join,
    LookupJoin,
    Table,
    get_entity_names,
    make_template,
)

# Titles that discovery and extraction match on when traversing a workbook.
UNASSIGNED_MARK = "Unassigned"
SOURCE_PAGE_TITLE = "Source Data"
SKIPPED_TABLES = ("LeetCode Problems",)
DIRECT_TABLES = ("Exercises", "Action Items")

NAME = Field("Name", "title")
DESCRIPTION = Field("Description", "rich_text")

STUDENT_FIELDS = (
    NAME,
    Field("Universal_ID", "rich_text"),
    Field("Cohort", "select"),
    Field("Workbooks", "relation"),
)


def _link(name: str, target: str, join: Join | None = None) -> Field:
    return Field(name, "relation", target, join)


def _look_up(name: str, target: str, **gold_names: str) -> Field:
    return _link(name, target, LookupJoin(gold_names))


def _reverse_relation(name: str, target: str) -> Field:
    """Define the reverse side of a two-way relation, which gold drops as redundant."""
    return Field(name, "relation", target, dropped=True)


TEMPLATE = make_template(
    Table("Exercises", (NAME, Field("Progress", "select"))),
    Table(
        "Action Items",
        (
            NAME,
            Field("Assigned_By", "people"),
            Field("Due_Date", "date"),
            Field("Done", "checkbox"),
        ),
    ),
    Table(
        "Locations",
        (
            Field("City", "title"),
            Field("Country", "select"),
            Field("Region", "select"),
            _reverse_relation("Roles", "Roles"),
        ),
    ),
    Table(
        "Domains",
        (
            NAME,
            _link(
                "Parents",
                "Domains",
                LookupJoin({"Name": "ParentDomainName"}, required=True),
            ),
            _reverse_relation("Roles", "Roles"),
        ),
        gold_renames={"Name": "DomainName"},
    ),
    Table("Levels", (NAME, _reverse_relation("Roles", "Roles"))),
    Table(
        "Resumes & Profiles",
        (
            NAME,
            Field("Link", "url"),
            Field("Files", "files", dropped=True),
            _reverse_relation("Targeted_Role", "Roles"),
        ),
    ),
    Table("Remote Status", (NAME, DESCRIPTION, _reverse_relation("Roles", "Roles"))),
    Table(
        "Companies",
        (
            NAME,
            Field("Why_its_interesting", "rich_text"),
            _reverse_relation("Roles", "Roles"),
            _reverse_relation("Contacts", "People"),
            _reverse_relation("Expected_Requirements_Satisfied", "Requirements"),
        ),
    ),
    Table(
        "People",
        (
            NAME,
            _look_up(
                "Affiliated_Companies",
                "Companies",
                id="CompaniesID",
                Name="AffiliatedCompanyName",
            ),
            _reverse_relation("Interviews_Given", "Interviews"),
        ),
    ),
    Table("Business Units", (NAME, _reverse_relation("Roles", "Roles"))),
    Table("Functional Units", (NAME, _reverse_relation("Roles", "Roles"))),
    Table(
        "Interview Rounds",
        (NAME, DESCRIPTION, _reverse_relation("Interviews", "Interviews")),
    ),
    Table(
        "Question Retrospectives",
        (
            NAME,
            Field("Self_Rating", "number"),
            _link("Behavioral_Problem_Equivalent", "Behavioral Problems"),
            _link("LeetCode_Equivalent", "LeetCode Problems"),
            _reverse_relation("Interview", "Interviews"),
        ),
    ),
    Table(
        "Behavioral Patterns",
        (
            NAME,
            DESCRIPTION,
            _reverse_relation(
                "Related_to_Behavioral_Problems_(Pattern)", "Behavioral Problems"
            ),
        ),
    ),
    Table(
        "Behavioral Problems",
        (
            NAME,
            _link("Pattern", "Behavioral Patterns", InheritJoin()),
            _reverse_relation("Question_Retrospectives", "Question Retrospectives"),
        ),
    ),
    Table(
        "Market Compensation",
        (NAME, Field("Market_Base", "number"), _reverse_relation("Role", "Roles")),
        stacked=False,
    ),
    Table(
        "Roles",
        (
            Field("Title", "title"),
            Field("Stage", "select"),
            _look_up(
                "Company",
                "Companies",
                id="CompaniesID",
                Name="CompaniesName",
                Why_its_interesting="CompaniesWhy_its_interesting",
            ),
            _look_up("Level", "Levels", id="LevelsID", Name="LevelsName"),
            _link(
                "Domain",
                "Domains",
                InheritJoin(("DomainsID", "DomainName", "ParentDomainName")),
            ),
            _look_up(
                "Location",
                "Locations",
                id="LocationsID",
                City="City",
                Country="Country",
                Region="Region",
            ),
            _link("Market_Compensation", "Market Compensation", InheritJoin()),
            _link("Requirements_Satisfied_by_Role", "Requirements"),
            _look_up(
                "Resumes_&_Profiles",
                "Resumes & Profiles",
                id="ResumesProfilesID",
                Name="ResumesProfilesName",
            ),
            _look_up("Contacts", "People", id="PeopleID", Name="PeopleName"),
            _look_up(
                "Business_Unit",
                "Business Units",
                id="BusinessUnitsID",
                Name="BusinessUnitsName",
            ),
            _look_up(
                "Functional_Unit",
                "Functional Units",
                id="FunctionalUnitsID",
                Name="FunctionalUnitsName",
            ),
            _look_up(
                "Remote_Status",
                "Remote Status",
                id="RemoteStatusID",
                Name="RemoteStatusName",
                Description="RemoteStatusDescription",
            ),
            _look_up(
                "Hiring_Manager",
                "People",
                id="HiringManagerID",
                Name="HiringManagerName",
            ),
            _look_up("Recruiters", "People", id="RecruiterID", Name="RecruiterName"),
        ),
    ),
    Table(
        "Requirements",
        (
            NAME,
            _look_up(
                "Companies_Satisfying",
                "Companies",
                id="CompaniesID",
                Name="CompaniesSatisfyingName",
            ),
            _look_up(
                "Roles_Satisfying", "Roles", id="RolesID", Title="RolesSatisfyingTitle"
            ),
        ),
    ),
    Table(
        "Offers",
        (
            NAME,
            Field("Base_Salary", "number"),
            Field("Accepted", "checkbox"),
            _link("Role", "Roles", InheritJoin()),
        ),
    ),
    Table(
        "Interviews",
        (
            NAME,
            Field("Outcome", "select"),
            Field("Prep_Hours", "number"),
            _link("Interviewers", "People", InheritJoin()),
            _link("Question_Retrospectives", "Question Retrospectives", InheritJoin()),
            _look_up(
                "Round",
                "Interview Rounds",
                id="InterviewRoundsID",
                Name="InterviewRoundsName",
                Description="InterviewRoundsDescription",
            ),
            _reverse_relation("Role", "Roles"),
        ),
    ),
)

# The ``entity`` values of the gold table.
ENTITIES = get_entity_names(TEMPLATE)
