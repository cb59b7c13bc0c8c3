WITH lines AS (
    SELECT *, (price::DECIMAL(21,2) * quantity)::DECIMAL(21,2) AS amount, quantity::BIGINT AS bits,
           (quantity + CASE WHEN quantity < 0 THEN 1::HUGEINT << 64 ELSE 0 END)::UBIGINT AS unsigned_bits,
           (abs(round(amount, 1)) * 10)::HUGEINT AS tenths
    FROM shop_order_items
)
SELECT id, amount, (price + quantity)::DECIMAL(13,2) AS added, (price - quantity)::DECIMAL(13,2) AS subtracted,
       price::DOUBLE / nullif(quantity, 0) AS ratio, (price % nullif(quantity, 0))::DECIMAL(10,2) AS remainder,
       abs(amount) AS "absolute", ceil(amount)::BIGINT AS rounded_up, floor(amount)::BIGINT AS rounded_down,
       round(amount, 1)::DECIMAL(21,1) AS rounded, (trunc(amount * 10) * 0.1)::DECIMAL(21,1) AS truncated,
       if(round(amount, 1) < 0, '-', '') || format('{:,}.{}', (tenths // 10)::BIGINT, (tenths % 10)::INT) AS formatted,
       bits & 6 AS and_six, bits | 6 AS or_six, xor(bits, 6) AS xor_six, ~bits AS inverted,
       bits * 4 AS shifted_left, (unsigned_bits // 4)::BIGINT AS shifted_right,
       format('{:b}', unsigned_bits) AS base_2, format('{:o}', unsigned_bits) AS base_8,
       format('{:X}', unsigned_bits) AS base_16
FROM lines
