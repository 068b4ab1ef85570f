"""The daily balance sheet of the loan portfolio and the datasets it is built from."""
