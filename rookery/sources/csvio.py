"""CSV: warehouse export and re-read by position, and comment dumps by header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rookery import schemas

# Options shared by the warehouse CSV writer and reader: quotes doubled,
# nothing trimmed, null as an empty field and empty text as "".
_WAREHOUSE_CSV = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def write_warehouse_csv(df: DataFrame, kind: str, path: str, mode: str = "overwrite") -> None:
    """Headerless CSV of a warehouse table (``games``, ``moves`` or ``evals``),
    columns in table order, at most the kind's row cap per file."""
    ddl, cap = schemas.KINDS[kind]
    cols = [c.strip().split(" ")[0] for c in ddl.split(",")]
    (df.select(*cols).write.mode(mode).options(**_WAREHOUSE_CSV)
     .option("maxRecordsPerFile", cap).csv(path))


def read_warehouse_csv(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Exported CSV read back with the kind's fixed schema, by column position.

    ``multiLine`` keeps quoted line breaks inside one field; ``day`` stays text.
    """
    ddl, _ = schemas.KINDS[kind]
    return (spark.read.schema(ddl).options(**_WAREHOUSE_CSV)
            .option("emptyValue", "").option("multiLine", "true").option("mode", "FAILFAST")
            .csv(path))


def read_exported_files(spark: SparkSession, kind: str, ddl: str, folder: str, files: DataFrame) -> DataFrame:
    """Rows of exported files, each with the ``path`` of its file.

    ``files`` has their paths below ``folder``, which end in the kind and the
    file's name. Columns bind by position. A record with another number of
    fields, as an interrupted export leaves at the end of a file, is no row.
    """
    paths = [f"{folder.rstrip('/')}/{r['path']}" for r in files.select("path").toLocalIterator()]
    rows = (spark.read.schema(f"{ddl}, cut_off string").options(**_WAREHOUSE_CSV).option("emptyValue", "")
            .option("multiLine", "true").option("columnNameOfCorruptRecord", "cut_off").csv(paths))
    path = F.regexp_extract("_metadata.file_path", f"([^/]+/{kind}/[^/]+)", 1)
    return rows.select(path.alias("path"), "*").filter("cut_off IS NULL").drop("cut_off")


def _jfs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _header_line(spark: SparkSession, file_path: str) -> str:
    """The first line of a file, read through Hadoop."""
    jvm, p, fs = _jfs(spark, file_path)
    lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return lines.readLine() or ""
    finally:
        lines.close()


def read_comment_csv(spark: SparkSession, folder: str) -> DataFrame:
    """``id, text`` of every CSV file in ``folder``, picked by header name.

    Files may order their columns differently. Each file's header line is
    read (a few bytes per file), files are grouped by header, and each group
    is read with that header's column order, then the groups are unioned by
    name. Texts are kept as written; an empty or missing text becomes ``""``.
    """
    jvm, p, fs = _jfs(spark, folder)
    statuses = [s for s in fs.listStatus(p) if s.isFile() and not s.getPath().getName().startswith((".", "_"))]
    groups: dict[str, list[str]] = {}
    for s in statuses:
        path = s.getPath().toString()
        groups.setdefault(_header_line(spark, path), []).append(path)
    parts = []
    for header, files in sorted(groups.items()):
        names = _split_header(header)
        if "id" not in names:
            raise ValueError(f"CSV header without an id column: {header!r}")
        ddl = ", ".join(f"`{n}` string" for n in names)
        df = (spark.read.schema(ddl).option("header", "true").option("multiLine", "true")
              .option("quote", '"').option("escape", '"').option("enforceSchema", "false")
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("mode", "FAILFAST").csv(files))
        text = F.col("text") if "text" in names else F.lit(None).cast("string")
        parts.append(df.select(F.col("id"), F.coalesce(text, F.lit("")).alias("text")))
    if not parts:
        return spark.createDataFrame([], schemas.COMMENTS)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _split_header(header: str) -> list[str]:
    names, cur, quoted = [], [], False
    for ch in header:
        if ch == '"':
            quoted = not quoted
        elif ch == "," and not quoted:
            names.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    names.append("".join(cur))
    return [n.strip() for n in names]
