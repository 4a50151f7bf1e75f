-- Payment times written in the encoding that the transaction id selects.
-- uses: clean_transactions
SELECT transaction_id, payment_at, ((transaction_id % 7 + 7) % 7)::INTEGER AS encoding,
    -- The seven encodings, in order.
    [
        strftime(payment_at, '%x %X'),
        replace(strftime(payment_at, '%x %X'), ' ', chr(160)),
        strftime(payment_at, '%xT%XZ'),
        strftime(payment_at, '%xT%X+02:00'),
        strftime(payment_at, '%d/%m/%Y %X'),
        strftime(payment_at, '%x %H:%M'),
        strftime(payment_at, '0000-00-00 00:00:00')
    ][encoding + 1] AS scrambled_date
FROM clean_transactions
