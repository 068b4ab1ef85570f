"""Test the physical plan properties that determine how jobs perform on a cluster."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from loanhouse.functions.dates import changed_since
from loanhouse.operators import joins, sizes
from loanhouse.plans.audits.landing import find_replica_differences
from loanhouse.plans.portfolio.schedule import with_balances
from loanhouse.plans.reports.repayment import late_streaks
from loanhouse.plans.staff.collectors import worklists
from loanhouse.sources.book import LoanBook

DAY = date(2025, 1, 1)


@pytest.fixture
def plan_of(spark, data_root, capsys, as_if_large):
    def explain(job, *args) -> str:
        job(LoanBook.from_parquet(spark, str(data_root / "sf0.001")), *args).explain(
            "formatted"
        )
        plan = capsys.readouterr().out
        assert not re.search(
            "CartesianProduct|NestedLoop|EvalPython|SinglePartition", plan
        )
        return plan

    return explain


def test_incremental_extract_uses_predicate_pushdown(plan_of):
    plan = plan_of(lambda book: book.instalments.filter(changed_since(DAY)))
    assert "PushedFilters: [Or(GreaterThanOrEqual(fecha_creacion" in plan


def test_worklists_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of(worklists, DAY))


def test_late_streak_windows_are_range_partitioned(plan_of):
    windows = re.findall(
        r"windowspecdefinition\((.*?), specifiedwindowframe", plan_of(late_streaks, DAY)
    )
    assert windows and all("_range" in window for window in windows)


def test_fast_path_and_strict_json_parse_each_appear_once(plan_of):
    plan = plan_of(
        lambda book: find_replica_differences(
            book.loans, book.landed_lines("crcreditos"), DAY
        )
    )
    assert plan.count("from_json") == 2


def test_bucketed_tables_avoid_largest_shuffle(spark, data_root, capsys, as_if_large):
    parquet_book = LoanBook.from_parquet(spark, str(data_root / "sf0.001"))
    bucket_keys = {"crcronograma": "id", "crcronograma_det": "cronograma_id"}
    for name, key in bucket_keys.items():
        parquet_book.table(name).write.bucketBy(4, key).saveAsTable(name)
    bucketed_book = LoanBook.from_tables(
        lambda name: (
            spark.table(name) if name in bucket_keys else parquet_book.table(name)
        )
    )
    for book, expected_shuffles in ((parquet_book, 2), (bucketed_book, 0)):
        with_balances(book.loan_ids, book, DAY).explain()
        plan = capsys.readouterr().out
        assert (
            len(re.findall(r"Exchange hashpartitioning\((cronograma_)?id#", plan))
            == expected_shuffles
        )


@pytest.mark.parametrize("how", ["left_anti", "left_semi"])
@pytest.mark.parametrize("key", ["id", "if(id % 2 = 0, 2, id)"])
def test_semi_and_anti_join_parallelism_scales_with_input_size(
    spark, tmp_path, configure, how, key
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    padded_df = spark.range(8000).selectExpr(
        "id", f"{key} AS k", "rpad(string(id), 10000, '.') AS padding"
    )
    padded_df.write.parquet(str(tmp_path / "rows"), compression="none")
    left = spark.read.parquet(str(tmp_path / "rows"))
    right = spark.range(0, 8000, 3).toDF("k")
    joined_df = joins.lookup_join(left, right.union(right), "k", how).select(
        "id", F.spark_partition_id()
    )
    ids, partition_ids = zip(*joined_df.collect())
    assert sorted(ids) == sorted(
        row["id"] for row in left.join(right, "k", how).select("id").collect()
    )
    assert (
        len(set(partition_ids)) >= 8
        and max(Counter(partition_ids).values()) < len(ids) / 2
    )


def test_shuffle_config_scales_with_input_and_is_restored_on_error(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with sizes.shuffles_sized_for(session.range(1000)):
        assert session.conf.getAll == original_conf
    for num_partitions in (100, 600):
        with pytest.raises(RuntimeError), sizes.shuffles_sized_for(
            session.range(num_partitions << 20)
        ):
            assert sizes.get_shuffle_partitions(session) == num_partitions
            assert (
                int(session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))
                == 8 << 20
            )
            raise RuntimeError
        assert session.conf.getAll == original_conf
