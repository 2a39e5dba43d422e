-- The words that exports use for each standard payment state.
SELECT *
FROM (VALUES ('paid', 'paid'), ('pagado', 'paid'), ('completado', 'paid'), ('completed', 'paid'),
             ('pending', 'pending'), ('processing', 'pending'), ('refunded', 'refunded'),
             ('cancelled', 'cancelled'), ('canceled', 'cancelled')) AS words(word, state)
