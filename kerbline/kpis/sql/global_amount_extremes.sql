SELECT max(amount) AS max_transaction_amount, min(amount) AS min_transaction_amount FROM facts
