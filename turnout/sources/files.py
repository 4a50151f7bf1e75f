"""File system operations that the DataFrame API lacks, built on the Hadoop FileSystem API."""

from contextlib import closing

from pyspark.sql import DataFrame, SparkSession


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    # Fetch the listing from the JVM as one "{path,path}" string to avoid a Py4J call per entry.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    prefix = f"{children[0].getParent().toString()}/" if len(children) else "/"
    return sorted(entry[:-1] for entry in listing.split(prefix)[1:])


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether an existing path is a directory."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.getFileStatus(path).isDirectory()


def get_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the path as a fully qualified URI, unambiguous across machines and libraries."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def get_input_size_bytes(df: DataFrame, max_files: int) -> int | None:
    """Return the total size of a DataFrame's input files, or None if it has none or too many."""
    spark = df.sparkSession
    # Keep the file list in the JVM, since a large table has too many files to fetch.
    uris = df._jdf.inputFiles()
    if not 0 < len(uris) <= max_files:
        return None
    fs_paths = [
        _get_filesystem_and_path(spark, spark._jvm.java.net.URI(uri)) for uri in uris
    ]
    return sum(fs.getFileStatus(path).getLen() for fs, path in fs_paths)


def create_directory(spark: SparkSession, folder: str) -> None:
    """Create a directory, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if fs.exists(path) or not fs.mkdirs(path):
        raise OSError(f"Could not create {folder}")


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read the contents of a small file."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def remove_owned_directory(
    spark: SparkSession, folder: str, at_exit: bool = False
) -> None:
    """Delete a directory that this application created, either immediately or on exit."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if at_exit:
        fs.deleteOnExit(path)
    else:
        fs.delete(path, True)


def _get_filesystem_and_path(spark: SparkSession, location):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
