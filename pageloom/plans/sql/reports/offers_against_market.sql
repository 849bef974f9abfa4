SELECT offer.page_id AS offer_id, target_id AS role_id, offer.workbook_id,
       offered.texts['title Title'] AS Title,
       offer.numbers['number Base_Salary'] AS Base_Salary,
       coalesce(quotes, 0) AS quotes, market_base, Base_Salary / market_base AS pay_ratio
FROM flat_pages AS offer
JOIN known_links USING (table_name, page_id)
JOIN flat_pages AS offered ON offered.table_name = target_table AND offered.page_id = target_id
LEFT JOIN role_market_pay AS pay ON pay.role_id = target_id
WHERE offer.table_name = 'Offers' AND column_name = 'Role' AND target_table = 'Roles'
