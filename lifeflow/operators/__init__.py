"""Generic DataFrame operators: cleanse, validate, keep-latest, history, as-of
join, connected components and data-quality profiles.  They take column names
and rules as parameters; ``lifeflow.plans`` binds them to the insurance tables.
"""
