-- The two amounts as exact decimals.
billed_amount::VARCHAR::DECIMAL(28, 10) AS billed, paid_amount::VARCHAR::DECIMAL(28, 10) AS paid
