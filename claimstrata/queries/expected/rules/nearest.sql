-- A function from a dividend and a divisor to the nearest whole quotient, halves away from zero.
lambda pair: sign(pair[1]) * sign(pair[2])
    * ((floor(2 * abs(pair[1]))::HUGEINT + abs(pair[2])::HUGEINT) // nullif(2 * abs(pair[2])::HUGEINT, 0))
