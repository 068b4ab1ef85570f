"""A lender's data warehouse on Spark: replication, the daily close, audits and reports."""
