-- Part: the whole numbers n / d, halves rounded to even.
sign(n) * sign(d)
    * ((2 * abs(n) + abs(d)) // (2 * abs(d)) - (2 * abs(n) % (4 * abs(d)) = abs(d))::INT)
