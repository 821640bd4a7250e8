SELECT id, product_id, sale_price, pack_quantity, measure, amount,
       CASE WHEN sale_price > 0 AND pack_quantity > 0 AND amount > 0 THEN sale_price / (pack_quantity * amount) END
           AS price_per_measure
FROM staged
LEFT JOIN (
    SELECT id, measure,
           (replace(size.number, ',', '.')::DECIMAL(18, 2) * IF(size.unit IN ('lít', 'kg'), 1000, 1))::DOUBLE AS amount
    FROM (
        SELECT id, unnest([1, 2, 3]) AS preference, unnest(['piece', 'ml', 'g']) AS measure,
               unnest([
                   regexp_extract(title, '(?:^|[^0-9.,])(\d{1,6}(?:[.,]\d\d?)?) *(miếng|tờ)(?:\PL|$)', ['number', 'unit']),
                   regexp_extract(title, '(?:^|[^0-9.,])(\d{1,6}(?:[.,]\d\d?)?) *(ml|lít)(?:\PL|$)', ['number', 'unit']),
                   regexp_extract(title, '(?:^|[^0-9.,])(\d{1,6}(?:[.,]\d\d?)?) *(g|kg)(?:\PL|$)', ['number', 'unit'])
               ]) AS size
        FROM (SELECT id, lower(nfc_normalize(product_name)) AS title FROM staged)
    )
    WHERE size.number <> ''
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY preference) = 1
) USING (id)
