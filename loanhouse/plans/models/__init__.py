"""Models trained on the loan book: default risk, borrower segments and expected collections."""
