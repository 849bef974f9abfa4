SELECT child.page_id AS DomainsID, child.created AS Domains_created_time,
       child.edited AS Domains_last_edited_time, child.workbook_id, child.name AS DomainName,
       Parents, parent.name AS ParentDomainName
FROM (SELECT *, unnest(lists['relation Parents']) AS Parents
      FROM flat_pages WHERE table_name = 'Domains') AS child
JOIN flat_pages AS parent ON parent.table_name = 'Domains' AND parent.page_id = Parents
