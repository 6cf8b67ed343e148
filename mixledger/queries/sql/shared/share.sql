-- <1> over <2>, half up to three places, in whole-number arithmetic.
(((2000 * <1> + <2>) // (2 * <2>))::INTEGER * 0.001)::DECIMAL(4, 3) AS genre_category_pct
