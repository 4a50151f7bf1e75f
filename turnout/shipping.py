"""Distribution of this package to executors that do not have it installed."""

import io
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

import turnout
from turnout.sources.files import write_bytes
from turnout.sources.scratch import create_scratch_dir

_distributed_contexts: WeakSet[SparkContext] = WeakSet()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package and make it importable on executors, at most once per SparkContext."""
    context = spark.sparkContext
    package_dir = Path(turnout.__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit distributes.
    if context in _distributed_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Executors identify an added file by its base name, so the name must be unique.
    zip_path = f"{create_scratch_dir(spark, 'library')}/turnout-{uuid.uuid4().hex}.zip"
    write_bytes(spark, zip_path, zip_buffer.getvalue())
    context.addPyFile(zip_path)
    _distributed_contexts.add(context)
