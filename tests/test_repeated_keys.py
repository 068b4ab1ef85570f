"""Test that the duplicate key audit is exact and shuffles full rows only for candidate duplicates."""

import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanhouse.operators import membership
from loanhouse.plans.audits.integrity import repeated_keys
from loanhouse.sources.book import LoanBook
from tests.compare import to_sorted_tuples


def test_bloom_filter_is_applied_at_scan_without_join(spark, data_root, capsys):
    repeated_keys(LoanBook.from_parquet(spark, str(data_root / "sf0.001"))).explain()
    plan = capsys.readouterr().out
    assert len(re.findall(r"Filter .*might_contain", plan)) == 4
    assert not re.search("Join|Broadcast", plan)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    might_contain = membership.bloom_filter(
        spark.range(0, 100_000, 100).select(F.xxhash64("id"))
    )
    matched_ids = {
        row_id
        for (row_id,) in spark.range(100_000)
        .filter(might_contain(F.xxhash64("id")))
        .collect()
    }
    assert matched_ids >= set(range(0, 100_000, 100)) and len(matched_ids) < 1200


@pytest.mark.parametrize("max_bits", [membership._MAX_BITS, 64])
def test_edge_case_and_hot_key_counts_are_exact_regardless_of_filter_saturation(
    make_book, monkeypatch, max_bits
):
    monkeypatch.setattr(membership, "_MAX_BITS", max_bits)
    # Synthetic test data.
    hot_key_rows = [
        dict(id=n, cronograma_id=1, ncconceptos_id=47, monto=Decimal(n % 300))
        for n in range(900)
    ]
    book = make_book(
        crcronograma_det=[
            *hot_key_rows,
            dict(id=1, cronograma_id=47, ncconceptos_id=1),
            *[dict(cronograma_id=2)] * 2,
        ],
        crdisposiciones=[
            dict(id=n, credito_id=n, no_disposicion=1)
            for n in [*range(500), *range(200)]
        ],
        crsaldo_cartera_actual=[
            dict(cuenta=account, no_disposicion=0)
            for account in ("", "", "07", "7", None, None)
        ],
        empleado=[
            *(
                dict(num_empleado=5, nombres=name)
                for name in ("Ana", "ana", "Ana ", None, None)
            ),
            {},
            {},
        ],
    )
    assert to_sorted_tuples(repeated_keys(book)) == [
        ("crcronograma_det", "1|47", 900, 300),
        *sorted(("crdisposiciones", f"{n}|1", 2, 1) for n in range(200)),
        ("crsaldo_cartera_actual", "|0", 2, 1),
        ("empleado", "5", 5, 4),
    ]


def test_empty_tables_and_unique_keys_return_no_rows(make_book):
    assert (
        to_sorted_tuples(
            repeated_keys(
                make_book(empleado=[dict(num_empleado=1), dict(num_empleado=2)])
            )
        )
        == []
    )
