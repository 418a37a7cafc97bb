"""Read and write CSV files with a header, in a dialect that round-trips losslessly.

Embedded quotes are doubled, whitespace is preserved, a null is an empty field and an empty string is ``""``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfcast.sources.location import Location

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark reads "" as null unless nullValue is set to something else. Empty fields are read as null regardless,
# so the marker uses Unicode noncharacters, which do not occur in real text.
_UNUSED_NULL_MARKER = "﷐null﷐"

# Compressed and multiline files are not splittable and are read by a single task, so cap the rows per file.
_ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, target: Location, compressed: bool = False) -> None:
    """Write ``rows`` as a directory of CSV files, gzipped if ``compressed``, overwriting any existing output."""
    compression_options = (
        {"compression": "gzip", "zlib.compress.level": "THREE"} if compressed else {}
    )
    writer = rows.write.options(
        lineSep="\n",
        maxRecordsPerFile=_ROWS_PER_FILE,
        **_CSV_OPTIONS,
        **compression_options,
    )
    writer.csv(target.path, mode="overwrite")


def read_csv(
    source: Location,
    schema: StructType | str,
    line_end: str | None = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, failing on a header or value that does not match ``schema``.

    If ``line_end`` is None, the line separator is auto-detected. ``multi_line`` allows line breaks inside quoted
    fields, but makes the files non-splittable, so each is read by a single task.
    """
    reader = source.spark.read.schema(schema).options(
        mode="FAILFAST",
        enforceSchema=False,
        nullValue=_UNUSED_NULL_MARKER,
        **_CSV_OPTIONS,
    )
    return reader.csv(source.path, lineSep=line_end, multiLine=multi_line)
