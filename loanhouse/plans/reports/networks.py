"""Graph-based risk reports: loan renewal chains and borrower-guarantor groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanhouse.functions.money import MONEY_TOTAL_TYPE, zero_if_null, total
from loanhouse.operators.graph import connected_components, trace_roots
from loanhouse.operators.joins import lookup_join
from loanhouse.plans.links import with_application
from loanhouse.scratch import materialize
from loanhouse.sources.book import LoanBook, is_reviewed


def trace_renewal_origins(book: LoanBook) -> DataFrame:
    """Return each loan's original loan, renewal count and cumulative amount lent along the chain.

    A null or dangling parent reference ends the chain. Loans whose chain leads into a cycle are
    flagged as ``looped``.
    """
    loans = book.loans.select(
        F.col("id").alias("node"),
        "credito_anterior_id",
        zero_if_null("monto").alias("weight"),
    )
    parent_lookup = book.loans.selectExpr("id AS credito_anterior_id", "id AS parent")
    chains = trace_roots(
        lookup_join(loans, parent_lookup, "credito_anterior_id", "left")
    )
    origins = book.loans.selectExpr("id AS root", "fecha_contrato AS origin_date")
    traced_loans = lookup_join(chains, origins, "root").withColumnRenamed(
        "node", "credito_id"
    )
    return book.loan_ids.join(traced_loans, "credito_id", "left").select(
        "credito_id",
        F.col("root").alias("origin_id"),
        "origin_date",
        F.col("steps").alias("renewals"),
        F.col("weight").cast(MONEY_TOTAL_TYPE).alias("chain_monto"),
        F.col("root").isNull().alias("looped"),
    )


def build_guarantee_groups(book: LoanBook) -> DataFrame:
    """Return each borrower and guarantor of a reviewed loan with their group and its totals.

    A group is a connected component of the borrower-guarantor graph, identified by its smallest
    person id. Each loan counts towards its borrower's group.
    """
    loans = book.loans.filter(is_reviewed()).select("id", "solicitud_id", "monto")
    edges = materialize(
        with_application(loans, book, "persona_id", "aval_id")
        .filter(F.col("persona_id").isNotNull())
        .groupBy("persona_id", "aval_id")
        .agg(F.count("*").alias("loans"), F.sum("monto").alias("monto"))
    )
    components = connected_components(
        edges.selectExpr("persona_id AS a", "aval_id AS b")
    )
    guarantors = edges.filter(F.col("aval_id").isNotNull()).selectExpr(
        "aval_id AS persona_id"
    )
    person_totals = (
        edges.unionByName(guarantors, allowMissingColumns=True)
        .groupBy("persona_id")
        .agg(F.sum("loans").alias("loans"), F.sum("monto").alias("monto"))
        .join(components.withColumnRenamed("node", "persona_id"), "persona_id", "left")
        .withColumn("group_id", F.coalesce("component", "persona_id"))
    )
    group_totals = person_totals.groupBy("group_id").agg(
        F.count("*").alias("members"),
        F.sum("loans").alias("group_loans"),
        total("monto").alias("group_monto"),
    )
    members = person_totals.select("persona_id", "group_id")
    return lookup_join(members, group_totals, "group_id").select(
        "persona_id", *group_totals.columns
    )
