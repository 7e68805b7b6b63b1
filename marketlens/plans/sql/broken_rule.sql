CASE WHEN cell IS NULL THEN if(required, 'required', NULL)
     WHEN parsed IS NULL THEN 'type'
     WHEN column_name LIKE '%zip_code_prefix' AND NOT regexp_full_match(parsed, '[0-9]{5}')
       OR column_name LIKE '%state' AND NOT regexp_full_match(parsed, '[A-Z]{2}')
       OR column_name = 'payment_type'
          AND parsed NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')
       OR column_name IN ('price', 'freight_value', 'payment_installments', 'payment_value')
          AND TRY_CAST(parsed AS DOUBLE) < 0
       OR column_name = 'payment_sequential' AND TRY_CAST(parsed AS DOUBLE) <= 0 THEN 'value'
     WHEN length(parsed) > max_length THEN 'length' END
