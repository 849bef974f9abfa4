WITH links AS (
    SELECT page_id AS id, column_name AS name, target_id FROM page_links WHERE table_name = 'Roles'
), expanded AS MATERIALIZED (
    SELECT page_id AS RolesID, created AS Roles_created_time, edited AS Roles_last_edited_time,
           workbook_id, texts['title Title'] AS Title, texts['select Stage'] AS Stage,
           a.target_id AS Company, b.target_id AS Level, c.target_id AS Domain,
           d.target_id AS Location, e.target_id AS Market_Compensation,
           f.target_id AS Requirements_Satisfied_by_Role, g.target_id AS Resumes__Profiles,
           h.target_id AS Contacts, i.target_id AS Business_Unit, j.target_id AS Functional_Unit,
           k.target_id AS Remote_Status, l.target_id AS Hiring_Manager, m.target_id AS Recruiters
    FROM flat_pages
    LEFT JOIN links AS a ON a.id = page_id AND a.name = 'Company'
    LEFT JOIN links AS b ON b.id = page_id AND b.name = 'Level'
    LEFT JOIN links AS c ON c.id = page_id AND c.name = 'Domain'
    LEFT JOIN links AS d ON d.id = page_id AND d.name = 'Location'
    LEFT JOIN links AS e ON e.id = page_id AND e.name = 'Market_Compensation'
    LEFT JOIN links AS f ON f.id = page_id AND f.name = 'Requirements_Satisfied_by_Role'
    LEFT JOIN links AS g ON g.id = page_id AND g.name = 'Resumes_&_Profiles'
    LEFT JOIN links AS h ON h.id = page_id AND h.name = 'Contacts'
    LEFT JOIN links AS i ON i.id = page_id AND i.name = 'Business_Unit'
    LEFT JOIN links AS j ON j.id = page_id AND j.name = 'Functional_Unit'
    LEFT JOIN links AS k ON k.id = page_id AND k.name = 'Remote_Status'
    LEFT JOIN links AS l ON l.id = page_id AND l.name = 'Hiring_Manager'
    LEFT JOIN links AS m ON m.id = page_id AND m.name = 'Recruiters'
    WHERE table_name = 'Roles'
), pages AS MATERIALIZED (
    SELECT table_name AS tab, page_id AS id, name,
           texts['rich_text Why_its_interesting'] AS why, texts['rich_text Description'] AS about,
           texts['title City'] AS City, texts['select Country'] AS Country,
           texts['select Region'] AS Region, numbers['number Market_Base'] AS Market_Base
    FROM flat_pages
)
SELECT expanded.*,
       firm.id AS CompaniesID, firm.name AS CompaniesName, firm.why AS CompaniesWhy_its_interesting,
       grade.id AS LevelsID, grade.name AS LevelsName,
       DomainsID, DomainName, ParentDomainName,
       place.id AS LocationsID, place.City, place.Country, place.Region,
       pay.id AS MarketCompensationID, pay.name AS MarketCompensationName, pay.Market_Base,
       profile.id AS ResumesProfilesID, profile.name AS ResumesProfilesName,
       contact.id AS PeopleID, contact.name AS PeopleName,
       business.id AS BusinessUnitsID, business.name AS BusinessUnitsName,
       unit.id AS FunctionalUnitsID, unit.name AS FunctionalUnitsName,
       remote.id AS RemoteStatusID, remote.name AS RemoteStatusName,
       remote.about AS RemoteStatusDescription,
       manager.id AS HiringManagerID, manager.name AS HiringManagerName,
       recruiter.id AS RecruiterID, recruiter.name AS RecruiterName
FROM expanded
LEFT JOIN pages AS firm ON firm.tab = 'Companies' AND firm.id = Company
LEFT JOIN pages AS grade ON grade.tab = 'Levels' AND grade.id = Level
LEFT JOIN domain_lookup ON DomainsID = Domain
LEFT JOIN pages AS place ON place.tab = 'Locations' AND place.id = Location
LEFT JOIN pages AS pay ON pay.tab = 'Market Compensation' AND pay.id = Market_Compensation
LEFT JOIN pages AS profile ON profile.tab = 'Resumes & Profiles' AND profile.id = Resumes__Profiles
LEFT JOIN pages AS contact ON contact.tab = 'People' AND contact.id = Contacts
LEFT JOIN pages AS business ON business.tab = 'Business Units' AND business.id = Business_Unit
LEFT JOIN pages AS unit ON unit.tab = 'Functional Units' AND unit.id = Functional_Unit
LEFT JOIN pages AS remote ON remote.tab = 'Remote Status' AND remote.id = Remote_Status
LEFT JOIN pages AS manager ON manager.tab = 'People' AND manager.id = Hiring_Manager
LEFT JOIN pages AS recruiter ON recruiter.tab = 'People' AND recruiter.id = Recruiters
