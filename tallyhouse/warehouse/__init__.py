"""Star schema storage: atomic transactions, loading, maintenance and catalog setup."""
