SELECT DISTINCT product_quantity, qty_cases FROM record_rules
