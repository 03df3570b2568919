"""Tests for the storage layout: compression codecs, sizes, sort order and file counts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stemwood.operators.catalog_audits import (
    drop_duplicate_applications,
    find_duplicate_applications,
)
from stemwood.operators.cleaning import fill_numpy_formula
from stemwood.plans import layout
from stemwood.plans.export import compare_formats, export_parquet
from stemwood.queries import catalog
from stemwood.schemas import CATALOG_TAXON
from stemwood.sources.tables import load_table
from tests.comparing import assert_same_rows


@pytest.fixture
def applications(spark, data_dir):
    return load_table(spark, data_dir, "equation_application")


def get_file_count_and_size(directory):
    files = list(directory.rglob("part-*"))
    return len(files), sum(path.stat().st_size for path in files)


def test_parquet_exports_have_expected_codec_and_reported_size(applications, tmp_path):
    clean_df = fill_numpy_formula(applications)
    export_parquet(clean_df.limit(7).repartition(3), str(tmp_path))
    exported = export_parquet(clean_df, str(tmp_path))
    assert exported.snappy.count() == exported.zstd.count() == applications.count()
    for dataset, *file_stats in exported.sizes.collect():
        assert tuple(file_stats) == get_file_count_and_size(tmp_path / dataset)
        assert pq.read_table(tmp_path / dataset).num_rows == applications.count()
        for path in (tmp_path / dataset).glob("part-*"):
            codec = pq.read_metadata(path).row_group(0).column(0).compression
            assert dataset == f"parquet_{codec.lower()}"


def test_format_comparison_matches_files_on_disk(applications, tmp_path):
    report_df = compare_formats(applications, str(tmp_path))
    datasets = ("csv", "parquet_snappy", "parquet_zstd")
    file_stats = {name: get_file_count_and_size(tmp_path / name) for name in datasets}
    assert_same_rows(
        report_df,
        [(name, applications.count(), *file_stats[name]) for name in datasets],
    )


def test_sample_catalog_is_smallest_with_zstd(spark, data_dir):
    rows_by_size = (
        catalog.storage_footprint(spark, data_dir).orderBy("size_bytes").collect()
    )
    assert [row.dataset for row in rows_by_size] == [
        "parquet_zstd",
        "parquet_snappy",
        "csv",
    ]


def test_clustered_table_lookup_can_skip_most_files(
    applications, tmp_path, like_a_cluster
):
    clustered_df = layout.cluster_table(
        applications, [CATALOG_TAXON], str(tmp_path / "copy")
    )
    assert_same_rows(clustered_df, applications)

    taxon = (
        applications.groupBy(CATALOG_TAXON)
        .count()
        .orderBy("count", CATALOG_TAXON)
        .first()[0]
    )
    matched_df = layout.look_up(clustered_df, {CATALOG_TAXON: taxon})
    assert_same_rows(
        matched_df, applications.filter(applications[CATALOG_TAXON] == taxon)
    )
    column_index = applications.columns.index(CATALOG_TAXON)
    column_stats = [
        pq.read_metadata(path).row_group(0).column(column_index).statistics
        for path in (tmp_path / "copy").glob("part-*")
    ]
    assert (
        len(column_stats) == 8
        and sum(stats.min <= taxon <= stats.max for stats in column_stats) <= 2
    )


def test_compaction_preserves_rows_and_source_files(spark, applications, tmp_path):
    source_dir = tmp_path / "small"
    target_dir = tmp_path / "large"
    applications.repartition(16).write.parquet(str(source_dir))
    report_df = layout.compact_table(spark, str(source_dir), str(target_dir))
    assert_same_rows(
        report_df,
        [
            ("before", *get_file_count_and_size(source_dir)),
            ("after", *get_file_count_and_size(target_dir)),
        ],
    )
    assert (
        get_file_count_and_size(source_dir)[0],
        get_file_count_and_size(target_dir)[0],
    ) == (16, 1)
    assert_same_rows(spark.read.parquet(str(target_dir)), applications)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        layout.compact_table(spark, str(source_dir), str(source_dir))


def test_deduplication_removes_all_duplicate_applications(applications):
    deduplicated_df = drop_duplicate_applications(
        applications, find_duplicate_applications(applications)
    )
    assert (
        deduplicated_df.count()
        == applications.drop("equation_application_id").distinct().count()
    )
    assert find_duplicate_applications(deduplicated_df).filter("n_copies > 1").isEmpty()
