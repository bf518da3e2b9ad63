SELECT * FROM stg_cards
