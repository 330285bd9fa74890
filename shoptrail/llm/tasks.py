"""Helpers for running this package's Arrow kernels on Spark executors."""

import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Kernel = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]

_PACKAGE_DIR = Path(__file__).parents[1]
_UPLOAD_LOCK = Lock()


def map_batches(df: DataFrame, kernel: Kernel, schema: str | pa.Schema) -> DataFrame:
    """Apply ``kernel`` with ``mapInArrow``, shipping the package so it only needs to be installed on the driver."""
    _upload_package(df.sparkSession.sparkContext)
    return df.mapInArrow(
        kernel, schema if isinstance(schema, str) else from_arrow_schema(schema)
    )


def iter_single_row_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per row, for inputs where each row is an entire unit of work."""
    return (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(batch.num_rows)
    )


def _upload_package(sc: SparkContext) -> None:
    """Ship the package to the executors once per application, unless it was loaded from a ``--py-files`` archive."""
    archive_path = (
        Path(SparkFiles.getRootDirectory())
        / "outgoing"
        / f"{_PACKAGE_DIR.name}-sources.zip"
    )
    with _UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive_path, "w") as archive:
                for module in _PACKAGE_DIR.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                        module.read_bytes(),
                    )
            sc.addPyFile(str(archive_path))
