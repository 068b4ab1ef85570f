"""Tests for warehouse tables, snapshot tables and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from loanhouse.operators.merge import AmbiguousMatchError
from loanhouse.scratch import materialize, scratch_scope, get_scratch_root
from loanhouse.sources.files import Location
from loanhouse.sources.warehouse import Table, Warehouse, sanitize_table_name
from tests.compare import to_sorted_tuples

SCHEMA = "id bigint, v string"


@pytest.fixture
def table(warehouse, frame) -> Table:
    df = frame(SCHEMA, (1, "a"), (2, "b"))
    table = warehouse.table("t").create(df.schema)
    table.overwrite(df)
    return table


@pytest.mark.parametrize(
    "name, cleaned",
    [
        ("2025 aumentos-año", "_2025_aumentos_a_o"),
        ("../x", "___x"),
        ("9" * 300, "_" + "9" * 255),
    ],
)
def test_table_names_are_sanitized_and_usable(warehouse, name, cleaned):
    assert sanitize_table_name(name) == cleaned
    warehouse.table(name).create(StructType.fromDDL(SCHEMA))
    assert warehouse.table(cleaned).exists()


def test_empty_name_or_missing_table_raises(warehouse):
    with pytest.raises(ValueError):
        warehouse.table("")
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_create_makes_columns_nullable_and_preserves_existing_schema(warehouse):
    table = warehouse.table("t").create(StructType.fromDDL("a int not null"))
    table.create(StructType.fromDDL("b string"))
    assert table.schema == table.read().schema == StructType.fromDDL("a int")


def test_append_can_read_from_target_and_fills_missing_columns_with_null(table):
    table.append(table.read().selectExpr("id + 2 AS id"))
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b"), (3, None), (4, None)]


def test_truncate_preserves_schema_and_recreate_resets_table(table):
    table.truncate({"note": 1})
    assert (table.read().columns, table.read().count(), table.marks) == (
        ["id", "v"],
        0,
        {"note": 1},
    )
    table.recreate(StructType.fromDDL("other date"))
    assert (table.read().columns, table.marks) == (["other"], {})


def test_failed_write_leaves_table_unchanged(spark, frame, table):
    initial_version = table.version()
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'x') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df, {"done": True})
    with pytest.raises(AmbiguousMatchError):
        table.upsert(frame(SCHEMA, (1, "x"), (1, "y")), ["id"], {"done": True})
    assert not table.overwrite(frame(SCHEMA), unless_empty=True)
    assert table.version() == initial_version and table.retired_folders() == []
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


def test_interrupt_before_commit_preserves_existing_rows(
    spark, frame, table, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(Location, "move_to", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        table.overwrite(frame(SCHEMA, (9, "z")))
    assert to_sorted_tuples(Table(spark, table.location.url).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_concurrent_write_is_detected(spark, frame, table):
    def append_concurrently(existing_df):
        Table(spark, table.location.url).append(frame(SCHEMA, (3, "c")))
        return existing_df

    with pytest.raises(FileExistsError):
        table.revise(frame("id bigint", 1), ["id"], append_concurrently)
    assert table.read().count() == 3


def test_cleanup_removes_only_folders_written_by_current_run(spark, frame, table):
    def get_active_folders() -> set[str]:
        return {f"{table.location.url}/{name}" for name in table.version().folders}

    initial_folders = get_active_folders()
    reopened_table = Table(spark, table.location.url)
    for row_id in range(3):
        previous_folders = get_active_folders()
        reopened_table.overwrite(frame(SCHEMA, (row_id, "c")))
    assert set(reopened_table.retired_folders()) == initial_folders | previous_folders
    assert all(any(Path(folder).iterdir()) for folder in initial_folders)


def test_snapshot_remains_readable_after_next_write(frame, table):
    snapshot_df = table.read()
    table.upsert(frame(SCHEMA, (1, "changed")), ["id"])
    table.mark({"note": 1})
    assert to_sorted_tuples(snapshot_df) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize(
    "key", ["id", "string(id)", "decimal(id) / 4", "date_from_unix_date(id)"]
)
def test_merges_rewrite_only_affected_key_ranges(spark, tmp_path, key):
    def make_df(*range_args, value_expr="md5(string(id))"):
        return spark.range(*range_args).selectExpr(f"{key} AS k", f"{value_expr} AS v")

    table = Table(spark, str(tmp_path / "with space")).create(make_df(0).schema)
    table.overwrite(materialize(make_df(0, 300_000, 2)), key="k")
    initial_folders = set(table.version().folders)
    assert (
        len(initial_folders) >= 4
        and len(table.read_near(make_df(15, 16), "k").inputFiles()) == 1
    )

    string_keys_df = make_df(16, 17).selectExpr("string(k) AS k")
    assert (
        table.read_near(string_keys_df, "k").inputFiles()
        == table.read_near(make_df(16, 17), "k").inputFiles()
    )

    table.upsert(make_df(15, 16, value_expr="'new'"), ["k"])
    assert initial_folders < set(table.version().folders)
    table.upsert(make_df(16, 17, value_expr="'changed'"), ["k"])
    table.replace(make_df(15, 16, value_expr="explode(array('one', 'two'))"), ["k"])
    assert len(initial_folders - set(table.version().folders)) == 1

    table.compact()
    assert table.read().count() == 150_002 and not initial_folders & set(
        table.version().folders
    )
    assert to_sorted_tuples(table.read().filter("length(v) < 32").select("v")) == [
        ("changed",),
        ("one",),
        ("two",),
    ]


def test_catalog_table_reflects_latest_version(spark, frame, tmp_path):
    def read_from_catalog(name: str = "named.t") -> list[tuple]:
        return to_sorted_tuples(spark.newSession().table(name))

    warehouse = Warehouse(spark, str(tmp_path / "with space"), "named")
    table = warehouse.table("t").create(StructType.fromDDL(SCHEMA))
    assert read_from_catalog() == [] and spark.table("named.t").schema == table.schema
    table.overwrite(frame(SCHEMA, (0, "gone")))
    table.overwrite(frame(SCHEMA, (1, "a"), (2, "b")))
    assert read_from_catalog() == [(1, "a"), (2, "b")]
    table.upsert(frame(SCHEMA, (2, None), (3, "c")), ["id"])
    table.append(frame(SCHEMA, (4, "d")))
    with pytest.raises(AmbiguousMatchError):
        table.upsert(frame(SCHEMA, (1, "x"), (1, "y")), ["id"])
    expected = [(1, "a"), (2, None), (3, "c"), (4, "d")]
    assert read_from_catalog() == expected

    warehouse.table("t", "other dataset").create(table.schema).append(table.read())
    table.truncate()
    for database in ("named", "other_dataset"):
        spark.sql(f"DROP DATABASE {database} CASCADE")
    Warehouse(spark, warehouse.root, "named").register()
    assert (read_from_catalog(), read_from_catalog("other_dataset.t")) == ([], expected)


def test_tables_can_be_queried_by_name(warehouse, table):
    warehouse.table("t", "other").create(table.schema)
    sql = "SELECT v FROM t WHERE array_contains(:ids, id)"
    assert to_sorted_tuples(warehouse.select(sql, {"ids": [2, 2, 5]})) == [("b",)]
    assert to_sorted_tuples(warehouse.select(sql, {"ids": [2]}, "other")) == []


def test_scratch_tables_use_scratch_root_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
        assert get_scratch_root(spark).removeprefix("file:") in file
        assert Location(spark, file).exists()
    assert not Location(spark, file).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
