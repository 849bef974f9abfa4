SELECT * FROM children WHERE block_type = 'child_page' AND has_children
