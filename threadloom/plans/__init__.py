"""The jobs. In each package, `queries.py` runs them on a data folder and `*.sql` states their results."""
