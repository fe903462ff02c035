"""Claims business logic: cleaning, loading, audits and reports over DataFrames, a star schema or a warehouse."""
