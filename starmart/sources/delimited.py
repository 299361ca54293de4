"""Delimited text files (CSV with any separator), read by Spark's CSV source.

Two ways in:

* :func:`read_delimited` reads one file or folder whose files share a header,
  with types inferred from the values (or given as a schema).  Charset
  aliases that Spark rejects, such as ``latin1``, are translated first.
* :func:`read_delimited_by_name` reads a set of files whose headers differ
  (columns added, dropped or reordered between years).  Files are grouped by
  header, each group is read with its own header, and the groups are united
  by column name, never by position.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.functions.parsing import charset


def read_delimited(
    spark: SparkSession,
    path: str | list[str],
    sep: str = "|",
    encoding: str = "latin1",
    schema: StructType | str | None = None,
    infer: bool = True,
    header: bool = True,
) -> DataFrame:
    """Read delimited text with a header.

    ``infer=True`` infers column types from the values (whole numbers become
    INT, or BIGINT when a value needs it; ISO-8601 times become TIMESTAMP);
    ``infer=False`` keeps every column as text.  Empty fields are NULL and
    values keep their spaces.
    """
    reader = (
        spark.read.option("sep", sep)
        .option("header", header)
        .option("encoding", charset(encoding))
        .option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def first_line(file, chunk: int = 1 << 16) -> bytes:
    """First line of an open binary file, of any length, without its line end."""
    head = b""
    while b"\n" not in head and (more := file.read(chunk)):
        head += more
    return head.split(b"\n", 1)[0].rstrip(b"\r")


def _first_lines(encoding: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from starmart.sources.archives import _open

        for batch in batches:
            heads = []
            for path in batch["path"]:
                with _open(path) as f:
                    heads.append(first_line(f).decode(encoding))
            yield pd.DataFrame({"path": list(batch["path"]), "header": heads})

    return run


def file_headers(spark: SparkSession, path_glob: str, encoding: str = "latin1") -> DataFrame:
    """``(path, header)`` for every file of ``path_glob``; each task reads only first lines."""
    listing = spark.read.format("binaryFile").load(path_glob).select("path")
    py_encoding = {"ISO-8859-1": "latin-1"}.get(charset(encoding), charset(encoding))
    return listing.mapInPandas(_first_lines(py_encoding), "path string, header string")


def read_delimited_by_name(
    spark: SparkSession,
    path_glob: str,
    sep: str = ";",
    encoding: str = "latin1",
    by_name: bool = True,
) -> DataFrame:
    """Read many delimited files as one table of text columns, aligned by header name.

    Header names are matched ignoring case and surrounding spaces and named in
    upper case; a column a file lacks is NULL for its rows.  With
    ``by_name=False`` the files must all share the first file's header, and a
    file whose header differs fails the read.

    Only the distinct headers and their file lists reach the driver (one row
    per file, like any file listing); the rows themselves are read by Spark.
    """
    if not by_name:
        return (
            spark.read.option("sep", sep)
            .option("header", True)
            .option("encoding", charset(encoding))
            .option("enforceSchema", False)
            .csv(path_glob)
        )
    groups = (
        file_headers(spark, path_glob, encoding)
        .groupBy("header")
        .agg(F.sort_array(F.collect_list("path")).alias("paths"))
        .collect()
    )
    frames = []
    for g in sorted(groups, key=lambda r: r["paths"][0]):
        names = [n.strip().upper() for n in g["header"].split(sep)]
        schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(names))])
        part = read_delimited(spark, list(g["paths"]), sep=sep, encoding=encoding, schema=schema)
        frames.append(part.select(*[F.col(f"_c{i}").alias(n) for i, n in enumerate(names)]))
    if not frames:
        return spark.createDataFrame([], StructType([]))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
