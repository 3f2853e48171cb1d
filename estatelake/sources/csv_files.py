"""Comma-separated files: typed scans of raw extracts and spreadsheet exports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.functions.csvtext import MISSING_TOKENS
from estatelake.functions.names import check_unique_names, clean_header_name
from estatelake.operators.joins import broadcast_if_small

BOM = "\ufeff"

# Declared types of the raw extract columns, keyed by cleaned header name.
# Codes and months are text: '01' and '2024-01' must not become numbers.
RAW_TYPES = {
    "code_geo": "string",
    "libelle_geo": "string",
    "code_parent": "string",
    "echelle_geo": "string",
    "annee_mois": "string",
    "nb_ventes_maison": "bigint",
    "nb_ventes_appartement": "bigint",
    "nb_ventes_local": "bigint",
    "nb_mutations": "bigint",
    "nb_ventes_whole_appartement": "bigint",
    "nb_ventes_whole_maison": "bigint",
    "nb_ventes_whole_apt_maison": "bigint",
    "nb_ventes_whole_local": "bigint",
    "moy_prix_m2_maison": "double",
    "moy_prix_m2_appartement": "double",
    "moy_prix_m2_apt_maison": "double",
    "moy_prix_m2_local": "double",
    "moy_prix_m2_whole_appartement": "double",
    "moy_prix_m2_whole_maison": "double",
    "moy_prix_m2_whole_apt_maison": "double",
    "moy_prix_m2_whole_local": "double",
}


def _whole_number(c):
    """A count written '5' or '5.0' as a long; a real fraction raises under ANSI mode."""
    dec = c.cast("decimal(38,6)")
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(dec == F.floor(dec), dec.cast("bigint"))
        .otherwise(F.raise_error(F.concat(F.lit("not a whole number: "), c)))
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] = RAW_TYPES,
    mode: str = "FAILFAST",
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV files with a header into typed columns named by the lake rule.

    Every field is read as text (no inference and no positional schema),
    missing-value tokens become NULL, header names are cleaned, and declared
    columns are cast by name. ``FAILFAST`` rejects rows whose field count
    differs from the header's. Files may start with a byte-order mark. All files
    of ``path`` must have the same header; one with other names or another order
    raises, since its values would land in the wrong columns.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", mode)
        .option("multiLine", multi_line)
        .option("enforceSchema", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )
    names = [clean_header_name(c.lstrip(BOM)) for c in raw.columns]
    check_unique_names(names, raw.columns)
    cols = []
    for old, new in zip(raw.columns, names):
        c = F.col(f"`{old}`")
        c = F.when(~c.isin(*MISSING_TOKENS), c)
        t = types.get(new)
        if t == "bigint":
            c = _whole_number(c)
        elif t and t != "string":
            c = c.cast(t)
        cols.append(c.alias(new))
    return raw.select(*cols)


def _quote_if_needed(c: Column) -> Column:
    """Text of a string field: quoted (quotes doubled) when it holds a comma, quote,
    line break or surrounding white space, or is empty; NULL becomes an empty field."""
    needs = c.rlike(r'[",\r\n]') | c.rlike(r"(?s)^\s|\s$") | (c == "")
    quoted = F.concat(F.lit('"'), F.regexp_replace(c, '"', '""'), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs, quoted).otherwise(c)


def _header_name(name: str) -> str:
    if name == "" or any(ch in name for ch in ',"\r\n') or name != name.strip():
        return '"' + name.replace('"', '""') + '"'
    return name


def csv_sink(df: DataFrame, path: str, bom: bool = True, single_file: bool = False,
             order_by: tuple[str, ...] = ()) -> None:
    """Overwrite ``path`` with ``df`` as UTF-8 CSV text for spreadsheet users.

    A header line, commas between fields, NULL as an empty field and an empty
    string as ``""``; with ``bom`` the file starts with a byte-order mark.

    ``single_file`` (for small outputs) writes one file whose lines are built
    with string functions, rows sorted by ``order_by``: a field holding a
    comma, quote, line break or surrounding space is quoted with quotes
    doubled. Otherwise Spark's CSV writer writes one file per partition, each
    with its header; it quotes fields holding a comma or quote, and keeps
    surrounding spaces unquoted.
    """
    if single_file:
        spark = df.sparkSession
        header = (BOM if bom else "") + ",".join(_header_name(c) for c in df.columns)
        fields = []
        for f in df.schema.fields:
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, T.StringType):
                fields.append(_quote_if_needed(c))
            else:
                fields.append(F.coalesce(c.cast("string"), F.lit("")))
        keys = [F.col(f"`{k}`").alias(f"__k{i}") for i, k in enumerate(order_by)]
        body = df.select(F.lit(1).alias("__h"), *keys, F.concat_ws(",", *fields).alias("value"))
        head = spark.createDataFrame([(header,)], "value string").select(
            F.lit(0).alias("__h"), *[F.lit(None).cast(df.schema[k].dataType).alias(f"__k{i}")
                                     for i, k in enumerate(order_by)], "value")
        # One partition sorted with the header first: the file's line order is explicit.
        sort_cols = ["__h"] + [f"__k{i}" for i in range(len(order_by))]
        head.unionByName(body).repartition(1).sortWithinPartitions(*sort_cols) \
            .select("value").write.mode("overwrite").text(path)
        return
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )


def read_export(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read a :func:`csv_sink` export back, casting columns by name."""
    # An unquoted empty field is NULL and a quoted one ("") the empty string:
    # the parser hands back this never-occurring marker for unquoted empties,
    # which the reader then turns into NULL.
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    names = [c.lstrip(BOM) for c in raw.columns]
    return raw.toDF(*names).select(*[F.col(n).cast(types.get(n, "string")).alias(n) for n in names])


def land_csv(spark: SparkSession, csv_path: str, landed_dir: str, table: str,
             types: Mapping[str, str] = RAW_TYPES) -> int:
    """Land raw CSV extracts as the Parquet table ``table`` of ``landed_dir``; returns rows landed.

    The files are read with :func:`csv_scan` (cleaned names, missing-value
    tokens, declared types, ragged rows rejected) and written once, so every
    later stage reads typed columnar data.
    """
    from estatelake.sources.landed import landed_path, with_row_count

    observed, obs = with_row_count(csv_scan(spark, csv_path, types), f"land_{table}")
    observed.write.mode("overwrite").parquet(landed_path(landed_dir, table))
    return int(obs.get["rows"])


#: Blocks of files whose first line numbers are sent to all tasks.
MAX_BROADCAST_BLOCKS = 200_000


def write_csv_folder(lines: DataFrame, path: str) -> None:
    """Land delivered lines (``file_id``, ``line_no``, ``line``) as one folder of CSV files, each with its own header."""
    lines.repartition("file_id").sortWithinPartitions("file_id", "line_no").select(
        "file_id", "line").write.partitionBy("file_id").mode("overwrite").text(path)


def read_csv_folder(spark: SparkSession, path: str, store: str) -> DataFrame:
    """The lines of a folder of :func:`write_csv_folder` again, numbered from 1 in each file.

    Large files are read in blocks, each by one task; a block's lines are
    counted first, so that those of the next block go on from there. The lines
    are kept in ``store`` meanwhile.
    """
    raw = spark.read.schema("line string, file_id bigint").text(path)
    raw.select("file_id", "line", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
               F.monotonically_increasing_id().alias("place")).write.mode("overwrite").parquet(store)
    rows = spark.read.parquet(store)
    blocks = rows.groupBy("file_id", "file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_id").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    # Few beside the lines: once they are broadcast, no line is moved to be numbered.
    blocks = blocks.select("file", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(broadcast_if_small(blocks, MAX_BROADCAST_BLOCKS), ["file", "block"]).select("file_id", (F.col("place") + F.col("shift")).alias("line_no"), "line")
