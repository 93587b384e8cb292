SELECT * FROM stg_customer WHERE entity_type = 'individual'
