-- The main columns of each gold row, and as doc the whole row.
SELECT entity,
       doc ->> (entity || 'ID') AS page_id,
       doc ->> (entity || '_last_edited_time') AS version_time,
       workbook_id,
       StudentUniversalID AS studentuniversalid,
       StudentName AS studentname,
       Title AS title,
       Stage AS stage,
       CompaniesID AS companiesid,
       CompaniesName AS companiesname,
       LevelsName AS levelsname,
       ParentDomainName AS parentdomainname,
       PeopleID AS peopleid,
       PeopleName AS peoplename,
       AffiliatedCompanyName AS affiliatedcompanyname,
       CompaniesSatisfyingName AS companiessatisfyingname,
       BehavioralPatternsName AS behavioralpatternsname,
       Assigned_By AS assigned_by,
       Done AS done,
       Base_Salary AS base_salary,
       Market_Base AS market_base,
       doc
FROM (SELECT *, to_json(build_gold_table)::VARCHAR AS doc FROM build_gold_table)
