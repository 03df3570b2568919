"""File and directory utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Mapping, Sequence
from glob import iglob
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stemwood.operators.frames import exprs, union_all


def locate(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = locate(spark, location)
    return file_system.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path with its file system scheme, as it appears in file listings."""
    file_system, path = locate(spark, location)
    return file_system.makeQualified(path).toString()


def literal_path(path: str) -> str:
    """Escape glob characters so that readers do not treat text like ``[2024]`` as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def glob(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths in a directory that match a glob pattern."""
    file_system, path = locate(spark, f"{literal_path(directory)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or []
    ]


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder to a path that does not exist yet."""
    file_system, target = locate(spark, destination)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        locate(spark, source)[1], target
    ):
        raise OSError(f"Could not move {source} to {destination}")


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    file_system, path = locate(spark, location)
    return file_system.getContentSummary(path).getLength()


def file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Map file names to sizes, non-recursively; empty if the directory does not exist."""
    file_system, path = locate(spark, f"{literal_path(directory)}/*")
    files = (status for status in file_system.globStatus(path) or [] if status.isFile())
    return {status.getPath().getName(): status.getLen() for status in files}


def list_files_recursive(spark: SparkSession, directory: str) -> list[str]:
    """List all files under a directory as relative paths; empty if it does not exist."""
    file_system, path = locate(spark, f"{literal_path(directory)}/*")
    files = []
    for status in file_system.globStatus(path) or []:
        name = status.getPath().getName()
        if status.isFile():
            files.append(name)
        else:
            files += [
                f"{name}/{f}"
                for f in list_files_recursive(spark, f"{directory}/{name}")
            ]
    return files


def is_marker(name: str) -> bool:
    """Return whether readers skip this file name, as with ``_SUCCESS`` and checksum files."""
    return name.startswith(("_", "."))


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file."""
    file_system, path = locate(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    file_system, path = locate(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def relative_to(spark: SparkSession, base_dir: str, path: Column | str) -> Column:
    """Strip the ``base_dir`` prefix from a path, so it stays stable if the directory is moved."""
    return F.regexp_replace(path, rf"\A\Q{qualify_path(spark, base_dir)}\E/", "")


def uri_to_path_sql(uri: str) -> str:
    """Return SQL that converts a file URI to the format of the `read_files` ``path`` column."""
    return rf"regexp_replace(url_decode(replace({uri}, '+', '%2B')), r'\A(\w+):///', '$1:/')"


def require_listable_filenames(
    spark: SparkSession, location: str, name_pattern: str
) -> None:
    """Raise if Java would skip local files: non-ASCII file names require a UTF-8 locale."""
    file_system, path = locate(spark, location)
    encoding = spark._jvm.System.getProperty("sun.jnu.encoding")
    if encoding == "UTF-8" or file_system.getUri().getScheme() != "file":
        return
    local_path = path.toUri().getPath()
    for name in chain(
        iglob(local_path), iglob(f"{local_path}/**/{name_pattern}", recursive=True)
    ):
        if not name.isascii():
            raise ValueError(
                f"Java reads file names as {encoding} and cannot see {name!a}; "
                "start Spark under a UTF-8 locale, such as LC_ALL=C.UTF-8"
            )


def scan_files(
    spark: SparkSession, location: str | list[str], name_pattern: str, **options: str
) -> DataFrame:
    """Load the matching files as ``binaryFile``, unless the options specify another ``format``.

    The location can be a file, a glob, a directory (searched recursively), or a list of these.
    """
    if isinstance(location, str):
        require_listable_filenames(spark, location, name_pattern)
    reader = spark.read.format("binaryFile")
    return reader.load(
        location, pathGlobFilter=name_pattern, recursiveFileLookup=True, **options
    )


def list_empty_files(scan: DataFrame) -> DataFrame:
    """Return rows for the zero-byte files, which `scan_files` lists but does not read."""
    spark = scan.sparkSession
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark)
    return (
        uris.selectExpr(f"{uri_to_path_sql('value')} AS path")
        .join(scan, "path", "left_anti")
        .selectExpr(
            "path", "timestamp_seconds(0) modificationTime", "0L length", "X'' content"
        )
    )


def read_files(
    spark: SparkSession, location: str | list[str], name_pattern: str
) -> DataFrame:
    """Read the ``path``, ``modified_at``, ``length`` and ``content`` of the matching files.

    Raises if no files match. Empty files are included so that empty uploads can be reported.
    """
    files = scan_files(spark, location, name_pattern)
    if not len(files._jdf.inputFiles()):
        raise FileNotFoundError(f"No file like {name_pattern} in {location}")
    return files.union(list_empty_files(files)).withColumnRenamed(
        "modificationTime", "modified_at"
    )


def storage_footprint(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Compute ``n_files`` and ``size_bytes`` per ``dataset`` using only file listings.

    A dataset is one or more directories. Marker, checksum and hidden files are excluded.
    """
    totals = exprs("count(*) AS n_files", "coalesce(sum(length), 0) AS size_bytes")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)

    def load_files(directories: str | Sequence[str]) -> DataFrame:
        directory_list = [directories] if isinstance(directories, str) else directories
        return reader.load([literal_path(directory) for directory in directory_list])

    return union_all(
        load_files(directories).select(F.lit(dataset).alias("dataset"), *totals)
        for dataset, directories in paths.items()
    )
