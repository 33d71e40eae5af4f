"""Tests for loading from, serving from and repairing a model registry stored as text files."""

import datetime as dt
import os
import statistics

import pytest

from shelfcast.operators import registry
from shelfcast.plans import sql
from shelfcast.plans.registry import repair_latest_pointers, scan_model_metadata
from shelfcast.plans.serving import predict_next_days
from shelfcast.sources.registry_files import parse_pointers, read_registry_folder
from shelfcast.sources.tables import Tables
from shelfcast.storage.table import Outputs
from tests import small_data as data
from tests.comparison import assert_same_rows, run_sql, values


def test_pointer_must_be_valid_json_object_with_string_version(spark):
    # Synthetic examples of corrupt pointer files.
    invalid = [
        None,
        "",
        "null",
        "{}",
        '"1"',
        '{"version": 1}',
        '{"version": "1"',
        '[{"version": "1"}]',
    ]
    invalid += ['{"version": "1"}' + suffix for suffix in ("}", ", {}", "]}")] + [
        '{"other": {"x": tru}, "version": "1"}'
    ]
    valid = [' {"version": "1"}\n', '{"score": Infinity, "version": "\\u0031"}']
    files = [
        (f"{data.series_folder(f'{n:02}')}/latest.json", text, data.NOON)
        for n, text in enumerate(invalid + valid)
    ]
    pointers_df = parse_pointers(spark.createDataFrame(data.registry_table(*files)))
    assert values(pointers_df, "version", by="series_key") == [None] * len(invalid) + [
        "1"
    ] * len(valid)


def test_truncated_metadata_is_never_partially_parsed(spark):
    path, text, modified_at = data.metadata_file("a", "VERSION")
    files = [
        (path.replace("VERSION", str(end)), text[:end], modified_at)
        for end in range(len(text) + 1)
    ]
    metadata_df = registry.parse_metadata(
        spark.createDataFrame(data.registry_table(*files))
    )
    assert values(
        metadata_df.filter("readable OR best_model IS NOT NULL"),
        "version",
        by="version",
    ) == [str(len(text))]


def test_registry_folder_matches_registry_table(spark, messy_dir, tmp_path):
    files = Tables(spark, messy_dir).registry_files.filter(
        "startswith(path, 'models/') AND content <> ''"
    )
    for row in files.collect():
        path = tmp_path / row.path.replace("models/daily", "any name")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(row.content, encoding="utf-8")
        os.utime(path, (0, data.NOON.replace(tzinfo=dt.timezone.utc).timestamp()))
    from_disk = read_registry_folder(spark, str(tmp_path))
    assert_same_rows(registry.parse_metadata(from_disk), registry.parse_metadata(files))
    assert set(values(from_disk, "modified_at", by="path")) == {data.NOON}


def test_load_one_model_resolves_pointer_or_raises_with_reason(spark, messy_dir):
    tables = Tables(spark, messy_dir)
    model = registry.load_one_model(tables.registry_files, tables.saved_models, "a/b")
    assert (model.version, model.base_score, model.best_model) == (
        "3",
        33.0,
        "xgb_fallback_from_naive",
    )
    for series_id, reason in [
        ("tripled", "no_pointer"),
        ("blank", "no_model"),
        ("spiked", "bad_metadata"),
    ]:
        with pytest.raises(FileNotFoundError, match=f"'{series_id}'.*{reason}"):
            registry.load_one_model(
                tables.registry_files, tables.saved_models, series_id
            )


def test_unreadable_metadata_files_are_quarantined_with_paths(
    spark, messy_dir, tmp_path
):
    scan_model_metadata(spark, messy_dir, str(tmp_path))
    paths = values(
        Outputs(spark, str(tmp_path)).table("unreadable_metadata").read(),
        "path",
        by="path",
    )
    assert paths == [
        f"models/daily/id=spiked/v{version}/metadata.json" for version in range(2, 6)
    ]


def test_pointer_repair_is_idempotent(spark, sample_dir, tmp_path):
    first, second = (
        repair_latest_pointers(spark, sample_dir, str(tmp_path)) for _ in range(2)
    )
    assert not first.filter("action NOT IN ('keep', 'none')").isEmpty()
    assert second.filter("action NOT IN ('keep', 'none')").isEmpty()
    assert values(second, "old_version", by="series_key") == values(
        first, "new_version", by="series_key"
    )


def walk(tree: list, features: dict) -> float:
    node = tree[0]
    while node.feature:
        node = tree[
            node.below if features[node.feature] < node.threshold else node.above
        ]
    return node.leaf
