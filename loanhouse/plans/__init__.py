"""The lender's jobs and reports, one package per subject.

Their functions take a `LoanBook`, warehouse tables and an explicit date; none reads the clock.
Each package also has

* ``queries``: ready-made runs that take a session and a folder of source tables, and
* ``expected_sql``: the same results stated independently in DuckDB SQL, which the tests compare.
"""

from datetime import date

# For the ready-made queries: the first day of business, and the day that they report on unless
# the caller passes another.
OPENING_DATE = date(2023, 1, 1)
CLOSE_DATE = date(2025, 1, 1)
