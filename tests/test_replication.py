"""Tests for replication modes, landing files, failures and restarts. Malformed lines are synthetic."""

import json
import random
from collections import Counter
from contextlib import nullcontext
from dataclasses import replace
from datetime import date
from uuid import uuid4

import pytest
from pyspark.sql.types import StructType

from loanhouse.plans.replication import batches
from loanhouse.sources.landing import LandingFolder
from loanhouse.sources.sql import render_sql_template
from tests.compare import to_sorted_tuples

DAY = date(2025, 1, 1)
SCHEMA = "id bigint, v string"


class FakeSource(dict):
    """In-memory source keyed by table name that records reads and fails the first `outages` of them."""

    def __init__(self):
        self.reads, self.outages = [], 0

    def table(self, schema, name, split_by=None):
        self.reads.append(name)
        if len(self.reads) <= self.outages:
            raise ConnectionError("source is down")
        return nullcontext(self[name])


@pytest.fixture
def source() -> FakeSource:
    return FakeSource()


@pytest.fixture
def landed(spark, frame, tmp_path):
    def make_landing_folder(lines_by_day: dict[int, list[str]]) -> LandingFolder:
        rows = [
            (date(2024, 12, day), line_number % 2, line_number, line)
            for day, lines in lines_by_day.items()
            for line_number, line in enumerate(lines)
        ]
        folder = LandingFolder(spark, str(tmp_path / "restored"))
        folder.restore(
            frame(
                "fecha_ejecucion date, fragmento int, no_linea int, linea string", *rows
            )
        )
        return folder

    return make_landing_folder


def test_shards_stay_near_target_size(spark, tmp_path):
    df = spark.range(0, 5000, 1, 1).selectExpr("id", "repeat('x', id % 100) AS v")
    LandingFolder(spark, str(tmp_path), shard_bytes=50_000).write(df, DAY)
    *full_sizes, last_size = (
        shard.stat().st_size for shard in sorted(tmp_path.rglob("part-*"))
    )
    assert (
        full_sizes
        and all(45_000 < size < 55_000 for size in full_sizes)
        and last_size < 55_000
    )


def test_shards_stay_near_target_size_with_skewed_row_sizes(spark, tmp_path):
    width_expr = "CASE WHEN id = 25000 THEN 70000 WHEN id < 22000 THEN 0 ELSE 350 END"
    df = spark.range(0, 26_000, 1, 1).selectExpr(
        "id", f"repeat('ñ', {width_expr}) AS v"
    )
    folder = LandingFolder(spark, str(tmp_path), shard_bytes=50_000)
    folder.write(df, DAY)
    *other_sizes, single_line_size = sorted(
        shard.stat().st_size for shard in tmp_path.rglob("part-*")
    )
    assert single_line_size < 140_100 and all(
        49_000 < size <= 50_000 for size in other_sizes[2:]
    )
    assert to_sorted_tuples(folder.read(df.schema, DAY)) == to_sorted_tuples(df)


def test_reading_partially_written_batch_raises(spark, tmp_path):
    folder = LandingFolder(spark, str(tmp_path))
    folder.write(spark.range(3), DAY)
    (tmp_path / f"run_date={DAY}" / "_temporary").mkdir()
    with pytest.raises(FileNotFoundError, match="did not finish"):
        folder.lines(DAY)


def test_batch_with_malformed_line_is_rejected_and_reported(landed, tmp_path):
    folder = landed(
        {
            1: ['{"id": 1}', '{"id":\n1}', "{}"],
            2: ['{"id": 2}', ""],
            3: ['{"v": 3}'] * 2,
        }
    )
    schema = StructType.fromDDL(SCHEMA)
    path = str(tmp_path / "table")
    rejected = batches.load_batches(folder, schema, path, folder.run_dates())
    assert rejected == {date(2024, 12, 2): 1, date(2024, 12, 3): 2}
    assert to_sorted_tuples(
        batches.read_batches(folder, schema, path).select("id")
    ) == [(None,), (1,), (1,)]
    with pytest.raises(FileNotFoundError):
        batches.load_batches(folder, schema, path, [DAY])


def test_replay_records_batch_statuses_and_is_idempotent(landed, warehouse):
    folder = landed(
        {
            1: ['{"id": 1, "v": "a"}', '{"id": 1, "v": "b"}', '{"v": "keyless"}'],
            2: ['{"id": 2}', '{"id": 3'],
            3: ['{"id": 1}', '{"id": 1}', '{"id": 4}'],
            4: ['{"id": 1, "v": "c"}', '{"id": 4}', '{"id": 4}'],
        }
    )
    schema = StructType.fromDDL(SCHEMA)
    target = warehouse.table("t")
    for end_date in (date(2024, 12, 2), date.max, date.max):
        batches.replay_batches(folder, schema, target, "id", end_date)
    assert to_sorted_tuples(target.read()) == [
        (None, "keyless"),
        (1, "c"),
        (1, "c"),
        (4, None),
        (4, None),
    ]
    statuses = batches.get_batch_statuses(target).values()
    assert [status.split(":")[0] for status in statuses] == [
        "applied",
        *["rejected"] * 2,
        "applied",
    ]
    assert len(target.retired_folders()) == 1


@pytest.mark.parametrize("batches_per_merge", [1, 3, 99])
def test_replay_matches_sequential_upserts(landed, warehouse, batches_per_merge):
    rng, expected, lines = random.Random(7), [], {}
    for day in range(1, 13):
        batch = [(rng.choice([None, *range(day + 8)]), f"{day}.{n}") for n in range(3)]
        malformed_lines = ["{"] * (day % 5 == 0)
        lines[day] = [
            json.dumps({"id": key, "v": value}) for key, value in batch
        ] + malformed_lines
        existing_keys = {key for key, _ in expected} - {None}
        updates = [(key, value) for key, value in batch if key in existing_keys]
        if not malformed_lines and len(dict(updates)) == len(updates):
            expected = [(key, dict(updates).get(key, value)) for key, value in expected]
            expected += [
                (key, value) for key, value in batch if key not in existing_keys
            ]
    schema = StructType.fromDDL(SCHEMA)
    target = warehouse.table("t")
    batches.replay_batches(
        landed(lines), schema, target, "id", batches_per_merge=batches_per_merge
    )
    assert Counter(to_sorted_tuples(target.read())) == Counter(expected)


def test_run_date_placeholders():
    sql = "'{run_date}' '{fecha_filtro}' '{{ ds }}' '{\"other\": 1}'"
    assert render_sql_template(sql, DAY) == "'2025-01-01' " * 3 + "'{\"other\": 1}'"
