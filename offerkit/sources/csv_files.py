"""Listing CSV exports: reading stored file bodies and writing listing tables.

Reading: each stored body is a whole CSV file (byte-order mark, header,
quoted fields that may hold commas, doubled quotes and line ends). Spark
expressions cut bodies into records and records into fields, and the usual
missing-value tokens become NULL.

Writing: every CSV line is built with Spark expressions (quoting, NULL as an
empty field, doubles in shortest round-trip form). Tasks write parts side by
side, which then become exactly one UTF-8 file that starts with a byte-order
mark and a header line.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerkit.session import scratch_path
from offerkit.sources.tables import spread_small

# Field values read as missing, whether quoted or not.
NA_TOKENS = frozenset([
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>",
    "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
])
LISTING_COLUMNS = [
    "name", "price", "rating", "reviews_count", "screen_size", "processor", "ram", "storage", "gpu",
    "url", "image", "source", "brand", "model_name",
]
# A carriage return belongs to the line end only before a line feed. Possessive
# repeats never step back, so fields of any length take one pass.
_PLAIN = r"(?:[^,\r\n]++|\r(?!\n))*+"
_FIELD = rf'(?:"(?:[^"]++|"")*+(?:"|\z){_PLAIN}|(?!"){_PLAIN})'
_RECORD = rf"(?s){_FIELD}(?:,{_FIELD})*+"


def _fields(record: Column) -> Column:
    """Field texts of a record, without the quotes around them."""
    texts = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(rf"(?s),({_FIELD})"), 1)
    quoted = r'(?s)^"((?:[^"]++|"")*+)"?(.*)$'

    def text(field: Column) -> Column:
        inner = F.replace(F.regexp_extract(field, quoted, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inner, F.regexp_extract(field, quoted, 2))).otherwise(field)

    return F.transform(texts, text)


def read_records(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per data record of every stored CSV body: ``keep`` columns, line_no, all fields as text, and ``malformed``.

    Columns go by header name. A record with fewer fields than the header has
    NULL in the rest; one with more is malformed. Empty lines are no records.
    A quote that is never closed makes the rest of the file one field.
    """
    bare = F.regexp_replace("body", "^\ufeff", "")
    cut = files.select(*keep, F.filter(F.regexp_extract_all(bare, F.lit(_RECORD), 0), lambda r: r != "").alias("records"))
    # The header is read before the records part, so that none of them carries all others along.
    cut = cut.withColumn("header", _fields(F.get("records", F.lit(0))))
    rows = cut.select(*keep, "header", F.posexplode("records").alias("line_no", "record"))
    rows = rows.where("line_no > 0").withColumn("fields", _fields(F.col("record")))

    def value(name: str) -> Column:
        found = F.get("fields", (F.array_position("header", name) - 1).cast("int"))
        return F.when(~found.isin(*NA_TOKENS), found).alias(name)

    malformed = (F.size("fields") > F.size("header")).alias("malformed")
    return rows.select(*keep, F.col("line_no").cast("long").alias("line_no"), *map(value, LISTING_COLUMNS), malformed)


def read_listings_csv(files: DataFrame, parallelism: int | None = None) -> DataFrame:
    """One row per data record of every stored CSV body, all fields as text."""
    f = files.select("file_id", "body")
    f = f.repartition(parallelism, "file_id") if parallelism else spread_small(f)
    return read_records(f, ("file_id",)).drop("malformed")


# ------------------------------------------------------------------ writing

def csv_text(c: Column) -> Column:
    """A text field: quoted when it holds a comma, quote, CR or LF."""
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c), F.lit(""))


def csv_double(c: Column) -> Column:
    """A double in shortest round-trip form with at least one decimal (45999.0)."""
    s = c.cast("string")
    exp = F.regexp_extract(s, r"E(-?\d+)$", 1).cast("int")
    plain = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", ".0")
    mant = F.regexp_replace(F.regexp_extract(s, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    sign = F.when(exp < 0, F.lit("-")).otherwise(F.lit("+"))
    sci = F.concat(mant, F.lit("e"), sign, F.lpad(F.abs(exp).cast("string"), 2, "0"))
    out = F.when(~s.contains("E"), s).when((exp >= -4) & (exp < 16), plain).otherwise(sci)
    return F.coalesce(out, F.lit(""))


def csv_line(df: DataFrame, cols: list[str]) -> Column:
    parts = []
    types = dict(df.dtypes)
    for c in cols:
        t = types[c]
        if t == "double":
            parts.append(csv_double(F.col(c)))
        elif t in ("bigint", "int"):
            parts.append(F.coalesce(F.col(c).cast("string"), F.lit("")))
        else:
            parts.append(csv_text(F.col(c)))
    return F.concat_ws(",", *parts)


def write_single_csv(df: DataFrame, cols: list[str], path: str, order: list[str] | None = None) -> None:
    """Write ``cols`` of ``df`` as one CSV file at a new ``path`` (BOM, header, LF ends), in the order of columns ``order``."""
    write_lines(df.select(*(order or []), csv_line(df, cols).alias("csv_line")), cols, path, order)


def write_lines(lines: DataFrame, cols: list[str], path: str, order: list[str] | None = None) -> None:
    """Write the column ``csv_line`` of ``lines`` as one CSV file with the header ``cols`` at a new ``path``.

    Tasks write the lines side by side as parts in order, which the file
    system then joins. Where it can't join files, one task writes them all.
    """
    spark = lines.sparkSession
    parts_dir = scratch_path(spark, "csv-parts")
    rows = lines.orderBy(*order) if order else lines
    rows.select(F.col("csv_line").alias("value")).write.text(parts_dir)
    folder = spark._jvm.org.apache.hadoop.fs.Path
    target, source = folder(path), folder(parts_dir)
    fs = source.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(target):
        raise FileExistsError(path)
    fs.mkdirs(target.getParent())
    head = folder(source, "header")
    out = fs.create(head)
    out.write(bytearray(("\ufeff" + ",".join(cols) + "\n").encode()))
    out.close()
    parts = sorted((f.getPath() for f in fs.listStatus(source) if f.getPath().getName().startswith("part-") and f.getLen()), key=lambda p: p.getName())
    local = fs.getScheme() == "file"
    # A local file system makes the joined file anew; others add the parts to the first one.
    joined = [head, *parts] if local else parts
    try:
        if joined:
            every = spark.sparkContext._gateway.new_array(folder, len(joined))
            for k, part in enumerate(joined):
                every[k] = part
            (fs.getRawFileSystem() if local else fs).concat(target if local else head, every)
        if not local:
            fs.rename(head, target)
    except Py4JJavaError as error:
        if "UnsupportedOperationException" not in str(error.java_exception):
            raise
        _write_in_one_task(lines, cols, fs, folder, target, order or [])


def _write_in_one_task(rows: DataFrame, cols: list[str], fs, folder, target, order: list[str]) -> None:
    spark = rows.sparkSession
    out_dir = scratch_path(spark, "csv-out")
    lines = rows.select(F.lit(1).alias("_h"), F.struct(*order, F.lit(0)).alias("_o"), F.col("csv_line").alias("value"))
    nothing = F.lit(None).cast(lines.schema["_o"].dataType)
    header = spark.range(1).select(F.lit(0).alias("_h"), nothing.alias("_o"), F.lit("\ufeff" + ",".join(cols)).alias("value"))
    header.unionByName(lines).repartition(1).sortWithinPartitions("_h", "_o").select("value").write.text(out_dir)
    part = [f.getPath() for f in fs.listStatus(folder(out_dir)) if f.getPath().getName().startswith("part-")][0]
    fs.rename(part, target)


def csv_lines(df: DataFrame, cols: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """The CSV line of every row, with ``keep`` columns beside it."""
    return df.select(*keep, csv_line(df, cols).alias("csv_line"))

