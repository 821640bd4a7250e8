SELECT DISTINCT product_name,
       CASE WHEN by_rule_1 NOTNULL THEN 1
            WHEN by_rule_2 NOTNULL THEN 2
            WHEN by_rule_3 NOTNULL THEN 3 ELSE 0 END AS rule,
       pack_quantity
FROM sized_items
WHERE json_type(item, 'name') = 'VARCHAR'
