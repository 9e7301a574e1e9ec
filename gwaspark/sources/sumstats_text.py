"""Parse raw text summary statistics held as lines: ``(file_name, line_no, line)``.

Fields are bound by header name, whatever the column order, so files with
different layouts parse together correctly. A file is rejected whole when
its header lacks ``SNP``, ``Z`` or ``N`` (``missing_column``), a data line has
another field count (``bad_field_count``), or a Z or N field is neither
missing (``NA`` or empty) nor a decimal number (``bad_value``).

Validation is one partial aggregation per file; the per-file verdicts are
joined back to the lines (one row per file, small), so no file is ever
gathered into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gwaspark.functions.keys import study_from_file_name
from gwaspark.session import materialize

MISSING_TOKENS = ["NA", ""]
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
REQUIRED = ["SNP", "Z", "N"]
MAX_BROADCAST_FILES = 1_000_000


def _clean(line: Column) -> Column:
    """Drop one trailing carriage return, then outer spaces (tabs are kept)."""
    return F.trim(F.regexp_replace(line, "\r\\z", ""))


def _field(fields: Column, index: Column) -> Column:
    return F.when(index > 0, F.try_element_at(fields, index))


def _missing(value: Column) -> Column:
    return value.isNull() | value.isin(*MISSING_TOKENS)


def _bad_number(value: Column) -> Column:
    return ~_missing(value) & ~value.rlike(NUMBER_PATTERN)


def split_lines(lines: DataFrame, more: tuple[str, ...] = ()) -> tuple[DataFrame, bool]:
    """Each line with its fields and its file's header positions of SNP, Z, N and ``more``.

    Also returns whether the per-file header table was small enough to broadcast.
    """
    parsed = lines.select(
        "file_name", "line_no", F.split(_clean(F.col("line")), "\t", -1).alias("fields")
    )
    header = parsed.where(F.col("line_no") == 0).select(
        "file_name",
        F.size("fields").alias("n_fields"),
        *[F.array_position("fields", name).cast("int").alias(f"i_{name}") for name in (*REQUIRED, *more)],
    )
    # One row per file: broadcast after a size check, so lines are never shuffled to meet their header.
    stored = materialize(header, "headers")
    small = stored.count() <= MAX_BROADCAST_FILES
    return parsed.join(F.broadcast(stored) if small else stored, "file_name", "left"), small


def file_verdicts(split: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per file: its line count and rejection reason (null when accepted)."""
    data = F.col("line_no") > 0
    bad_count = data & (F.size("fields") != F.col("n_fields"))
    bad_value = data & (
        _bad_number(_field(F.col("fields"), F.col("i_Z"))) | _bad_number(_field(F.col("fields"), F.col("i_N")))
    )
    has_columns = F.coalesce(F.least(*[F.col(f"i_{name}") for name in (*REQUIRED, *more)]) > 0, F.lit(False))
    agg = split.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.bool_or(has_columns).alias("_has_columns"),
        F.bool_or(bad_count).alias("_bad_count"),
        F.bool_or(bad_value).alias("_bad_value"),
    )
    reason = (
        F.when(~F.col("_has_columns"), F.lit("missing_column"))
        .when(F.col("_bad_count"), F.lit("bad_field_count"))
        .when(F.col("_bad_value"), F.lit("bad_value"))
    )
    return agg.select("file_name", reason.alias("reason"), "n_lines")


def sumstats_file_rejects(lines: DataFrame) -> DataFrame:
    return file_verdicts(split_lines(lines)[0]).where(F.col("reason").isNotNull())


def _bound_rows(split: DataFrame, accepted: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    fields = F.col("fields")

    def value(name: str) -> Column:
        v = _field(fields, F.col(f"i_{name}"))
        return F.when(_missing(v), F.lit(None).cast("string")).otherwise(v)

    return (
        split.where(F.col("line_no") > 0)
        .join(accepted, "file_name", "left_semi")
        .select(
            "file_name",
            "line_no",
            study_from_file_name("file_name").alias("study"),
            value("SNP").alias("SNP"),
            value("Z").try_cast("double").alias("Z"),
            value("N").try_cast("double").alias("N"),
            *[value(name).alias(name) for name in more],
        )
    )


def parse_sumstats(lines: DataFrame, more: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Returns ``(sumstats, rejects, file_log)``.

    ``sumstats``: ``study, SNP, Z, N`` from accepted files, rows with a
    missing SNP, Z or N dropped, and per (study, SNP) the first line kept.
    Columns named in ``more``, such as the alleles, are required like the others and
    come last, after the row's ``file_name``.
    ``file_log``: per accepted file, lines read, dropped as incomplete and
    dropped as repeated SNPs.
    """
    split, small = split_lines(lines, more)
    verdicts = file_verdicts(split, more)
    # Accepted files all have a header, so the header count bounds them too.
    accepted = verdicts.where(F.col("reason").isNull()).select("file_name")
    accepted = F.broadcast(accepted) if small else accepted
    rows = _bound_rows(split, accepted, more)
    incomplete = reduce(Column.__or__, [F.col(name).isNull() for name in (*REQUIRED, *more)])
    complete = rows.where(~incomplete)
    w = Window.partitionBy("study", "SNP").orderBy("line_no", "file_name")
    ranked = complete.withColumn("_rank", F.row_number().over(w))
    kept = ranked.where(F.col("_rank") == 1)
    sumstats = kept.select("study", "SNP", "Z", "N", *(["file_name", *more] if more else []))
    read = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_read"),
        F.count_if(incomplete).alias("n_incomplete"),
    )
    repeated = ranked.groupBy("file_name").agg(F.count_if(F.col("_rank") > 1).alias("n_repeated"))
    log = (
        accepted.join(read, "file_name", "left")
        .join(repeated, "file_name", "left")
        .select(
            "file_name",
            F.coalesce("n_read", F.lit(0).cast("bigint")).alias("n_read"),
            F.coalesce("n_incomplete", F.lit(0).cast("bigint")).alias("n_incomplete"),
            F.coalesce("n_repeated", F.lit(0).cast("bigint")).alias("n_repeated"),
        )
    )
    return sumstats, verdicts.where(F.col("reason").isNotNull()), log


def read_sumstats_text(spark, path: str) -> DataFrame:
    """Lines of plain or compressed text sumstats files under ``path``, as ``(file_name, line_no, line)``.

    Line numbers rise through the file from 0 for the first line, without gathering it:
    a line counts from the first byte of its split. They have gaps between splits.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    # One row for each split of a file.
    splits = raw.groupBy(F.col("file_name").alias("_file"), F.col("_block").alias("_start")).agg(F.min("_seq").alias("_first"))
    same = (F.col("file_name") == F.col("_file")) & (F.col("_block") == F.col("_start"))
    line_no = F.col("_block") + F.col("_seq") - F.col("_first")
    return raw.join(F.broadcast(splits), same).select("file_name", line_no.alias("line_no"), "line")
