"""File helpers built on the Hadoop FileSystem API, so they support any URI that Spark can read."""

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern. Intended for directories; Spark lists data files itself."""
    file_system, path = resolve_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a small directory, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    return (
        [status.getPath().getName() for status in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def has_entries(spark: SparkSession, folder: str, prefix: str = "") -> bool:
    """Return whether a directory exists and has an entry whose name starts with ``prefix``, without a full listing."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return False
    entries = file_system.listStatusIterator(path)
    while entries.hasNext():
        if entries.next().getPath().getName().startswith(prefix):
            return True
    return False


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_path(spark, folder)
    file_system.mkdirs(path)


def read_bytes(spark: SparkSession, location: str) -> bytes | None:
    """Return the contents of a small file, or ``None`` if it does not exist."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return None
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = resolve_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, so that equivalent paths compare equal."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_local_path(spark: SparkSession, location: str) -> str | None:
    """Return the OS path for a location on a locally mounted file system, or ``None`` for any other storage."""
    file_system, path = resolve_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def is_within(spark: SparkSession, location: str, folder: str) -> bool:
    """Return whether ``location`` is ``folder`` or one of its descendants."""
    return f"{qualify_path(spark, location)}/".startswith(
        f"{qualify_path(spark, folder)}/"
    )
