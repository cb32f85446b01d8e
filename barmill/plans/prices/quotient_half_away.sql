-- Part: the whole numbers n / d, halves rounded away from zero.
sign(n) * sign(d) * ((2 * abs(n) + abs(d)) // (2 * abs(d)))
