"""File system helpers and CSV options shared by the jobs."""

import json
import logging
import re
import tempfile
import uuid
from urllib.parse import quote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    timestamp_add,
    try_url_decode,
    unix_millis,
    when,
    xxhash64,
)

logger = logging.getLogger(__name__)

# Spreadsheet-compatible CSV. Keep leading and trailing whitespace, which is significant in names.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Quoted fields may span lines. With a Unicode noncharacter as the null marker, an unquoted empty
# field is read as null while "" stays an empty string.
CSV_READ_OPTIONS = {
    **CSV_OPTIONS,
    "multiLine": True,
    "nullValue": "\uffff",
    "mode": "FAILFAST",
}

# Sentinel for an empty name, which is not a valid file name. Percent-encoding never produces it.
EMPTY_NAME = "%"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir`` and let ``checkpoint()`` use it.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="formcheck-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory, for staging or as a default output path."""
    run_dir = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    logger.info("Writing to %s", run_dir)
    return run_dir


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern on any Hadoop-compatible file system."""
    glob = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = glob.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(glob)
    return [match.getPath().toString() for match in matches or []]


def list_visible_paths(spark: SparkSession, directory: str) -> list[str]:
    """List a directory non-recursively, skipping the hidden paths that Spark's readers ignore."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    statuses = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    paths = (status.getPath().toString() for status in statuses)
    return [path for path in paths if not re.search(r"/(\.[^/]*|_[^/=]*)\Z", path)]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, for readers that treat every path as a pattern."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def encode_name(name: str) -> str:
    """Percent-encode a name as a path component, including a leading . or _ that would hide it."""
    encoded = quote(name, safe="") or EMPTY_NAME
    return re.sub(r"^[._]", lambda match: f"%{ord(match[0]):02X}", encoded)


def decode_name(part: Column) -> Column:
    """Decode a percent-encoded path component. Unencoded values are returned unchanged."""
    decoded = try_url_decode(replace(part, lit("+"), lit("%2B")))
    return when(part == EMPTY_NAME, "").otherwise(coalesce(decoded, part))


def file_id() -> Column:
    """Identify a row's source file version by hashing its path, size and modification time."""
    metadata = col("_metadata")
    return xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )


def file_modified_time() -> Column:
    """Return the source file's modification time in UTC, regardless of the session time zone."""
    millis = unix_millis("_metadata.file_modification_time")
    return timestamp_add("millisecond", millis, lit("1970-01-01").cast("timestamp_ntz"))


def write_metadata(spark: SparkSession, path: str, metadata: dict | list) -> None:
    """Write load metadata to a single small JSON file."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(json.dumps(metadata).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict | list | None:
    """Read a JSON metadata file, or return None if it is missing or partially written."""
    source = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(source):
        return None
    stream = fs.open(source)
    try:
        return json.loads(stream.readAllBytes())
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
