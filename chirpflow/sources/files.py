"""File formats: labelled CSV corpora, JSON Lines archives, delimited
text and one-value-per-line outputs, and schema-evolved Parquet reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpflow.sources.tables import LABELLED_SCHEMA, MESSAGE_SCHEMA

# Java charset name of the Windows Latin-1 code page (needs
# spark.sql.legacy.javaCharsets=true in Spark 4).
WINDOWS_1252 = "windows-1252"
# Never present in text; makes only unquoted empty fields read as null.
NULL_MARKER = "\u0000"


def _allow_charset(spark: SparkSession, encoding: str) -> None:
    """Spark 4 refuses charsets such as windows-1252 unless the legacy
    charset flag is on; turn it on when such an encoding is asked for."""
    if encoding.lower().replace("-", "") not in ("utf8", "utf16", "usascii", "iso88591"):
        if spark.conf.get("spark.sql.legacy.javaCharsets", "false") != "true":
            spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def read_labelled_csv(spark: SparkSession, path: str, encoding: str = WINDOWS_1252, multi_line: bool = True) -> DataFrame:
    """Headerless six-column labelled CSV under its declared schema.

    Quoted fields may hold commas, doubled quotes and line breaks. An
    unquoted empty field is null and a quoted one (``""``) the empty string.
    A file is then read by one task; where no field holds a line break, set
    ``multi_line`` to False and large files are split.
    """
    _allow_charset(spark, encoding)
    return (spark.read.schema(LABELLED_SCHEMA)
            .option("header", "false").option("encoding", encoding)
            .option("quote", '"').option("escape", '"').option("multiLine", multi_line)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("nullValue", NULL_MARKER).option("emptyValue", "")
            .csv(path))


def write_labelled_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Headerless CSV with doubled inner quotes, in ``encoding``."""
    _allow_charset(df.sparkSession, encoding)
    (df.write.option("header", "false").option("encoding", encoding)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def transcode_labelled_csv(spark: SparkSession, src: str, dest: str,
                           src_encoding: str = WINDOWS_1252, multi_line: bool = True) -> DataFrame:
    """Read a cp1252 labelled CSV and write it back as UTF-8."""
    rows = read_labelled_csv(spark, src, src_encoding, multi_line)
    write_labelled_csv(rows, dest, "UTF-8")
    return read_labelled_csv(spark, dest, "UTF-8", multi_line)


def read_json_archive(spark: SparkSession, path: str, json_array: bool = False) -> DataFrame:
    """Messages read under the declared nested schema: JSON Lines by
    default (splittable), or files each holding one JSON array of messages
    (``json_array``; each file is then read by one task, files in parallel)."""
    return spark.read.schema(MESSAGE_SCHEMA).option("multiLine", json_array).json(path)


def read_header_csv(spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = True,
                    multi_line: bool = True) -> DataFrame:
    """CSV with a header row. Pass ``schema`` for production reads of files
    whose column order is known; without it, columns are named by the header
    and types are inferred, which costs an extra pass over the data, or left
    as strings (``infer_types=False``). ``multi_line`` as in
    ``read_labelled_csv``."""
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", multi_line)
    return reader.schema(schema).csv(path) if schema else reader.option("inferSchema", infer_types).csv(path)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word file, one term per line, kept exactly (untrimmed; empty lines
    stay), repeats once. Only line feeds end a line."""
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("term")).distinct()


def write_json_archive(df: DataFrame, path: str) -> None:
    """JSON Lines (one object per line), so the archive splits across tasks."""
    df.write.json(path)


def write_delimited(df: DataFrame, path: str, sep: str = ";") -> None:
    """UTF-8 delimited lines, no header, standard CSV quoting."""
    (df.write.option("sep", sep).option("header", "false").option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def csv_line(cells, sep: str = ";"):
    """One delimited line from an array of cells with standard CSV quoting:
    a cell holding the separator, a quote or a line break is quoted, inner
    quotes doubled; a null cell is empty. Rows keep their own length."""
    def quote(c):
        return (F.when(c.isNull(), F.lit(""))
                .when(c.rlike('[' + sep + '"\r\n]'), F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')),
                                                               F.lit('"')))
                .otherwise(c))
    return F.array_join(F.transform(cells, quote), sep)


def write_lines(df: DataFrame, path: str) -> None:
    """One value per line (``df`` must have a single string column)."""
    df.write.text(path)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Each text file read whole, as (path, value)."""
    return spark.read.text(path, wholetext=True).selectExpr(
        "_metadata.file_path AS path", "value")


def read_evolved(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files written under older and newer schemas, read as one
    table: columns missing from older files come back null."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                    partitions: int, properties: dict[str, str] | None = None) -> DataFrame:
    """A database table read in ``partitions`` parallel key ranges (needs
    the database's JDBC driver on the classpath)."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
