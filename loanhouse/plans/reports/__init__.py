"""Management reports on exposure, repayment, credit lines and borrower relationships."""
