"""Tests for reading and writing files. All corrupt files are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random
from zlib import crc32

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gleanery.operators.joins import materialize_with_stats
from gleanery.session import overridden, get_shuffle_partitions
from gleanery.sources import scratch
from gleanery.sources.delimited import (
    COMMA,
    SEMICOLON,
    append_csv,
    read_csv,
    read_keys,
    write_csv,
)
from gleanery.sources.exports import write_text_files, write_table
from gleanery.sources.history import AppendOnlyTable, BatchKeys
from gleanery.sources.storage import Folder
from gleanery.sources.tables import validate_table_columns
from tests.support import list_part_files, make_df, physical_plan, text_lines, values

PRICE_SCHEMA = "id string, price double"
READ_ERRORS = (Py4JJavaError, PySparkException)


def write_csv_text(directory, text):
    (directory / "given.csv").write_text(text, encoding="utf-8")
    return str(directory / "given.csv")


def test_read_csv_matches_columns_by_header_and_ignores_bom(spark, tmp_path):
    path = write_csv_text(tmp_path, "\ufeffprice;extra;id\n1,5;x;007\nN/A;;8\n")
    assert values(
        read_csv(spark, path, PRICE_SCHEMA, SEMICOLON, required=["price"])
    ) == [("007", 1.5), ("8", None)]


@pytest.mark.parametrize("dialect", [COMMA, SEMICOLON])
def test_csv_round_trip_preserves_arbitrary_text_and_numbers(spark, tmp_path, dialect):
    rng = Random(7)
    schema = "first string, number double, last string"

    def random_text():
        return "".join(
            rng.choices("\r\n\0\t\"' #,;\\\ufeff\u2028é🏠", k=rng.randint(1, 4))
        )

    numbers = [None, 1e21, -1e-7, *(rng.random() for _ in range(2000))]
    df = make_df(
        spark, schema, [(random_text(), number, random_text()) for number in numbers]
    )
    write_csv(df, str(tmp_path / "out"), dialect)
    assert values(read_csv(spark, str(tmp_path / "out"), schema, dialect)) == values(df)


def test_missing_or_empty_csv_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "folder").mkdir()
    for path in (
        tmp_path / "missing",
        tmp_path / "folder",
        write_csv_text(tmp_path, ""),
    ):
        df = read_csv(spark, str(path), PRICE_SCHEMA, COMMA, required=["id"])
        assert (df.columns, df.count()) == (["id", "price"], 0)


@pytest.mark.parametrize("line", ["1,2,3", "1", "1,cheap"])
def test_read_csv_raises_on_malformed_row(spark, tmp_path, line):
    with pytest.raises(READ_ERRORS):
        read_csv(
            spark, write_csv_text(tmp_path, f"id,price\n{line}\n"), PRICE_SCHEMA, COMMA
        ).collect()


def test_required_columns_are_validated_before_reading(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the column.* id"):
        read_csv(
            spark,
            write_csv_text(tmp_path, "price\n1\n"),
            PRICE_SCHEMA,
            COMMA,
            required=["id"],
        )


def test_read_keys_skips_malformed_rows(spark, tmp_path):
    path = write_csv_text(tmp_path, "id;price\n01;1\n2;1;extra\n;1\n3;cheap\n")
    assert values(read_keys(spark, [path], "id", SEMICOLON)) == ["01", "3"]


def test_append_csv_preserves_existing_files(spark, tmp_path):
    path = str(tmp_path / "prices")
    append_csv(make_df(spark, PRICE_SCHEMA, [("1", 1234.5)]), path, SEMICOLON)
    initial_files = list_part_files(path)
    append_csv(make_df(spark, PRICE_SCHEMA, [("a;b", None)]), path, SEMICOLON)
    assert set(initial_files) < set(list_part_files(path))
    assert sorted(text_lines(path)) == ['"a;b";', "1;1234,5", "id;price", "id;price"]


def test_overwrite_archives_previous_output_and_failed_write_changes_nothing(
    spark, tmp_path
):
    path = str(tmp_path / "report")
    for key in "ab":
        write_csv(make_df(spark, PRICE_SCHEMA, [(key, 1.0)]), path, COMMA)
    with pytest.raises(READ_ERRORS):
        write_csv(
            spark.range(1).select(
                F.raise_error(F.col("id").cast("string")).cast("int")
            ),
            path,
            COMMA,
        )
    assert text_lines(path) == ["id,price", "b,1.0"]
    assert text_lines(tmp_path / "_superseded") == ["id,price", "a,1.0"]


def test_overwrite_interrupted_between_renames_is_recovered(spark, tmp_path):
    write_csv(
        make_df(spark, PRICE_SCHEMA, [("a", 1.0)]), str(tmp_path / "report"), COMMA
    )
    (tmp_path / "report").rename(tmp_path / "_ready-report")
    assert values(read_csv(spark, str(tmp_path / "report"), PRICE_SCHEMA, COMMA)) == [
        ("a", 1.0)
    ]


def test_superseded_output_expires_by_date(spark, tmp_path):
    for key in "ab":
        write_csv(
            make_df(spark, PRICE_SCHEMA, [(key, 1.0)]),
            str(tmp_path / "reports/prices"),
            COMMA,
        )
    store = Folder(spark, str(tmp_path))
    today = datetime.now(UTC).date()
    assert list(store.expired(today - timedelta(days=1))) == []
    (expired,) = store.expired(today + timedelta(days=1))
    assert text_lines(expired.path.removeprefix("file:")) == ["id,price", "a,1.0"]


@pytest.mark.parametrize("root", ["{}", "viewfs://exports/mounted"])
def test_write_text_files_creates_one_directory_per_name_on_any_file_system(
    spark, tmp_path, root
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./mounted", tmp_path.as_uri()
    )
    texts_df = make_df(spark, "name string, text string", [("a", "è\n2"), ("b", "3")])
    write_text_files(
        texts_df,
        f"{root.format(tmp_path)}/my texts",
        F.col("name"),
        F.col("text"),
        shards=7,
    )
    export_dirs = [
        tmp_path / f"my texts/shard={crc32(name.encode()) % 7}/export={name}"
        for name in "ab"
    ]
    assert list(map(text_lines, export_dirs)) == [["è", "2"], ["3"]]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "200", "-1"])
def test_history_keeps_first_row_per_key(spark, tmp_path, broadcast_limit):
    history = AppendOnlyTable(spark, str(tmp_path / "history"), PRICE_SCHEMA, ["id"])
    batch_df = make_df(
        spark, "price double, extra int, id string", [(2.0, 0, "1"), (3.0, 0, "01")]
    )
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert values(history.add(make_df(spark, "id string", [("1",)]))) == [
            ("1", None)
        ]
        assert values(history.add(batch_df)) == [("01", 3.0)]
        assert values(history.add(batch_df)) == []
    assert values(history.read()) == [("01", 3.0), ("1", None)]


@pytest.mark.parametrize("partition", [None, "side"])
def test_compaction_preserves_rows_and_their_segment_numbers(
    spark, tmp_path, partition
):
    history = AppendOnlyTable(
        spark,
        str(tmp_path / "history"),
        "id int, side string",
        ["id"],
        partition,
        fan_in=2,
    )
    rows = [(n, "ab"[n % 3 == 0]) for n in range(1, 10)]
    for row in rows:
        snapshot_df = history.read()
        assert values(history.add(make_df(spark, history.schema, {rows[0], row}))) == [
            row
        ]
        assert values(snapshot_df) == rows[: row[0] - 1]
    assert values(history.read()) == rows and values(history.read(3, 5)) == rows[2:5]
    assert {Path(path).parent.name for path in history.read().inputFiles()} == {
        "lot=1-8",
        "lot=9-9",
    }


def count_scanned_rows(df):
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return (
        execution.executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    "keys", [range(5, 400_000, 199_999), range(70_000, 70_500), range(70_000, 75_000)]
)
def test_small_batch_scans_only_part_of_large_history(spark, tmp_path, keys):
    history = AppendOnlyTable(
        spark, str(tmp_path / "history"), "id bigint", ["id"], fan_in=2
    )
    for ids_df in (
        spark.range(0, 400_000, 2),
        spark.range(1, 400_000, 2),
        spark.range(-1, 0),
    ):
        history.append(ids_df.repartition(4))
    batch_df = spark.range(keys.start, keys.stop, keys.step)
    assert set(keys) <= set(values(history.near(batch_df)))
    assert count_scanned_rows(history.near(batch_df)) <= 80_000
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert values(history.add(batch_df.union(spark.range(-2, 0)))) == [-2]


def test_timestamp_range_filter_includes_both_bounds(spark):
    hours_df = spark.range(3000).selectExpr(
        "id", "timestamp_seconds(3600 * id) as hour"
    )
    with overridden(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        range_filter = BatchKeys(
            hours_df.filter("id between 500 and 2000"), "hour"
        ).nearby
        assert values(hours_df.filter(range_filter), "id") == list(range(500, 2001))


def shuffled_scans(node, is_shuffled=False):
    """Return one flag per Parquet scan in a physical plan, true if the scan has an exchange or sort ancestor."""
    is_shuffled = is_shuffled or node.nodeName() in (
        "Exchange",
        "BroadcastExchange",
        "Sort",
    )
    children = [node.children().apply(i) for i in range(node.children().size())]
    node_flags = [is_shuffled] if node.nodeName().startswith("Scan parquet") else []
    return node_flags + [
        flag for child in children for flag in shuffled_scans(child, is_shuffled)
    ]


def test_large_batch_of_scattered_keys_does_not_shuffle_bucketed_history(
    spark, tmp_path
):
    def make_keys_df(start, end, step, side_expr):
        return spark.range(start, end, step).selectExpr(
            "md5(string(id)) as id", f"{side_expr} as side"
        )

    path = f"{tmp_path}/user's history"
    schema = "id string, side string"
    history = AppendOnlyTable(
        spark, path, schema, ["id", "side"], "side", fan_in=2, bucketed=True
    )
    for offset in range(3):
        history.append(make_keys_df(offset, 300_000, 3, "if(id % 2 = 0, 'a', 'b c:d')"))
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "1m",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        new_df = history.unseen(
            make_keys_df(0, 500_000, 5, "if(id % 4 = 0, 'a', 'b c:d')")
        )
        assert shuffled_scans(new_df._jdf.queryExecution().executedPlan()) == [False]
        assert (
            "Bucketed: true" in physical_plan(new_df)
            and new_df.count() == 40_000 + 15_000
        )


def test_deduplicates_across_segments_with_different_bucket_counts(
    spark, tmp_path, without_broadcasts
):
    history = AppendOnlyTable(
        spark, str(tmp_path / "history"), "id bigint", ["id"], bucketed=True
    )
    for num_partitions in (1, 2, 2, 3):
        with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
            history.add(spark.range(100 * num_partitions))
    assert values(history.read()) == list(range(300))


def test_large_batch_fetches_matching_rows_without_shuffling_history(
    spark, tmp_path, without_broadcasts
):
    history = AppendOnlyTable(
        spark,
        str(tmp_path / "history"),
        "twice bigint, id bigint",
        ["id"],
        bucketed=True,
    )
    for offset in (0, 1):
        history.append(spark.range(offset, 1000, 2).selectExpr("id", "2 * id as twice"))
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = history.matching(materialize_with_stats(spark.range(0, 2000, 7)))
        assert shuffled_scans(matched_df._jdf.queryExecution().executedPlan()) == [
            False
        ]
        assert values(matched_df) == [(2 * key, key) for key in range(0, 1000, 7)]


def test_compacted_segments_avoid_shuffle_alongside_unbucketed_segments(
    spark, tmp_path
):
    history = AppendOnlyTable(
        spark,
        str(tmp_path / "history"),
        "id bigint",
        ["id"],
        fan_in=2,
        bucket_merges=True,
    )
    for offset in range(3):
        history.append(spark.range(offset, 300, 3), seen=offset)
    assert values(
        history.matching(materialize_with_stats(spark.range(290, 310)))
    ) == list(range(290, 300))
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        new_df = history.unseen(batch := materialize_with_stats(spark.range(290, 310)))
        assert sorted(shuffled_scans(new_df._jdf.queryExecution().executedPlan())) == [
            False,
            True,
        ]
        assert (values(history.matching(batch)), values(new_df)) == (
            list(range(290, 300)),
            list(range(300, 310)),
        )
    assert (history.note(), values(history.read(2, 2))) == (
        {"seen": 2},
        list(range(1, 300, 3)),
    )


def test_empty_segments_can_be_compacted_into_buckets(
    spark, tmp_path, without_broadcasts
):
    history = AppendOnlyTable(
        spark,
        str(tmp_path / "history"),
        "id bigint",
        ["id"],
        fan_in=2,
        bucket_merges=True,
    )
    assert [values(history.add(spark.range(size))) for size in (0, 0, 1, 2)] == [
        [],
        [],
        [0],
        [1],
    ]


def test_bloom_filter_skips_files_without_matching_value(spark, tmp_path):
    history = AppendOnlyTable(
        spark,
        str(tmp_path / "history"),
        "id bigint, zone string",
        ["id"],
        None,
        16,
        True,
        ["zone"],
    )
    history.append(spark.range(80_000).selectExpr("id", "md5(string(id)) as zone"))
    df = history.read().filter(
        BatchKeys(
            spark.range(7, 8).selectExpr("md5(string(id)) as zone"), "zone"
        ).nearby
    )
    assert values(df.select("id")) == [7] and count_scanned_rows(
        df
    ) < 1.1 * 80_000 / get_shuffle_partitions(spark)


def test_metadata_is_committed_with_its_segment_and_carried_forward(
    spark, tmp_path, stop_once
):
    history = AppendOnlyTable(
        spark, str(tmp_path / "history"), "id bigint", ["id"], fan_in=2
    )
    assert history.note() == {}
    history.append(spark.range(1), seen=1, rules={"least": 2})
    history.append(spark.range(0), seen=2)
    stop_once("history")
    with pytest.raises(InterruptedError):
        history.append(spark.range(1, 2), seen=3)
    history.append(spark.range(2, 3))
    assert (history.note(), values(history.read())) == (
        {"seen": 2, "rules": {"least": 2}},
        [0, 2],
    )


def test_corrupt_history_raises_and_is_left_unchanged(spark, tmp_path):
    history = AppendOnlyTable(spark, str(tmp_path / "history"), PRICE_SCHEMA, ["id"])
    history.add(make_df(spark, PRICE_SCHEMA, [("1", 1.0)]))
    part_files = list_part_files(history.path)
    Path(part_files[0]).write_bytes(b"not Parquet")
    with pytest.raises(READ_ERRORS):
        history.add(make_df(spark, PRICE_SCHEMA, [("2", 2.0)]))
    assert list_part_files(history.path) == part_files


def test_source_table_missing_declared_column_fails_validation(spark, tmp_path):
    write_table(
        make_df(spark, "sitemap_id bigint, xml string", []),
        str(tmp_path / "sitemaps.parquet"),
    )
    with pytest.raises(ValueError, match="fetched_at"):
        validate_table_columns(spark, str(tmp_path), "sitemaps")


def test_scratch_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    path = (
        scratch.materialize(spark.range(4))
        ._jdf.queryExecution()
        .analyzed()
        .rdd()
        .getCheckpointFile()
        .get()
    )
    assert path.startswith(f"file:{checkpoint_dir}/")
    assert scratch.create_scratch_folder(spark, "test").startswith(
        f"file:{checkpoint_dir}/"
    )


def test_only_scratch_tables_are_released(spark, tmp_path):
    temp_df = scratch.materialize(spark.range(4), as_table=True)
    report_df = write_table(spark.range(4), f"{tmp_path}/report")
    files = [
        Path(df.inputFiles()[0].removeprefix("file:")) for df in (temp_df, report_df)
    ]
    scratch.release(temp_df, report_df)
    Folder(spark, f"{tmp_path}/report").discard()
    assert [path.exists() for path in files] == [False, True]


def test_materialize_step_releases_only_its_own_scratch_tables(spark):
    input_df = scratch.materialize(spark.range(4), as_table=True)
    files = []

    def run_step():
        doubled_df = scratch.materialize(input_df.union(input_df), as_table=True)
        files.extend(
            Path(df.inputFiles()[0].removeprefix("file:"))
            for df in (input_df, doubled_df)
        )
        return doubled_df.filter("id = 3")

    assert values(scratch.materialize_step(run_step)) == [3, 3]
    assert [path.exists() for path in files] == [True, False]


def test_checkpoint_dir_is_required_on_a_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.materialize(spark.range(1))
