"""The risk report as a CSV file, written and read back.

Written reports are headed CSV without an index column: null is an empty
field, a field holding a comma, quote or newline is double-quoted with quotes
doubled, text is never trimmed, doubles print so they read back to the same
value and timestamps keep microseconds.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_audit.sources.csv_records import read_records

_log = logging.getLogger(__name__)

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "lineSep": "\n",
}

READ_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
}


def _csv_field(name: str) -> str:
    if any(ch in name for ch in ',"\n\r'):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_report(report: DataFrame, path: str, *, single_file: bool = True) -> str | None:
    """Write ``report`` in its current row order as headed CSV; ``None`` when empty.

    Parts are written in parallel, one per sorted partition. With
    ``single_file`` they are then joined, after a header, into the one file
    ``path`` by a streamed copy in order; otherwise ``path`` is a folder of
    ordered parts, each with the header. Nothing is written for an empty report,
    and an existing ``path`` is never replaced.
    """
    if report.isEmpty():
        _log.warning("the report has no rows; no file written to %s", path)
        return None
    if not single_file:
        report.write.mode("errorifexists").options(**{**WRITE_OPTIONS, "header": "true"}).csv(path)
        return path
    spark = report.sparkSession
    parts_dir = f"{path}.parts-{uuid.uuid4().hex[:12]}"
    report.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(parts_dir)
    header = ",".join(_csv_field(c) for c in report.columns) + "\n"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(parts_dir).getFileSystem(conf)
    statuses = fs.listStatus(Path(parts_dir))
    parts = sorted(
        (s.getPath() for s in statuses if s.getPath().getName().startswith("part-")),
        key=lambda p: p.getName(),
    )
    out = fs.create(Path(path), False)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for part in parts:
            stream = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, conf, False)
            finally:
                stream.close()
    finally:
        out.close()
    fs.delete(Path(parts_dir), True)
    return path


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written report back in its order with ``schema``; empty text reads as null.

    One file is shared by many tasks, also where quoted fields hold newlines.
    """
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    record = F.from_csv("text", nullable.toDDL(), READ_OPTIONS)
    df = read_records(spark, path).where("not top").select(record.alias("record")).select("record.*")
    cols = [
        F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)
