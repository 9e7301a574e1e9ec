"""Schema-checked scans of the input tables.

Each scan names the columns the jobs need with their Spark types. A missing
column raises ``ValueError``; a column of another numeric width is cast; any
other type mismatch raises ``TypeError``. Only the named columns are selected,
so Catalyst prunes the Parquet read to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gwaspark.sources.sumstats_text import read_sumstats_text

GWAS_SCHEMA = {
    "study_id": "string",
    "chrom": "string",
    "pos": "bigint",
    "ref": "string",
    "alt": "string",
    "beta": "double",
    "se": "double",
    "pval": "double",
    "n_total": "bigint",
    "n_cases": "bigint",
    "eaf": "double",
    "loaded_at": "timestamp",
}
VARIANT_INDEX_SCHEMA = {
    "chr_id": "string",
    "position": "bigint",
    "ref_allele": "string",
    "alt_allele": "string",
    "rs_id": "string",
    "chr_id_b37": "string",
    "position_b37": "bigint",
}
SNP_LIST_SCHEMA = {"SNP": "string"}
SNP_ALLELES_SCHEMA = {"SNP": "string", "A1": "string", "A2": "string"}
MANIFEST_SCHEMA = {"line_no": "bigint", "path": "string"}
TRAITS_SCHEMA = {
    "study_id": "string",
    "trait_label": "string",
    "trait_type": "string",
    "pop_prev": "double",
    "samp_prev": "double",
}
PANEL_SCHEMA = {"SNP": "string", "CHR": "int", "BP": "bigint"}
# Columns of panel files that are neither keys nor annotations.
PANEL_EXTRAS = ["CM", "MAF"]
LD_WEIGHTS_SCHEMA = {"SNP": "string", "CHR": "int", "BP": "bigint", "w_ld": "double"}
ANNOT_COUNTS_SCHEMA = {"annot": "string", "chrom": "int", "m": "double"}
SUMSTATS_FILES_SCHEMA = {"file_name": "string", "line_no": "bigint", "line": "string"}

_NUMERIC = {"tinyint", "smallint", "int", "bigint", "float", "double"}


def quoted(name: str) -> str:
    """A column name for expressions; annotation names may hold dots."""
    return "`" + name.replace("`", "``") + "`"


def annotation_columns(panel: DataFrame) -> list[str]:
    """The annotations of LD scores or SNP memberships: every column but the keys and known extras."""
    return [c for c in panel.columns if c not in (*PANEL_SCHEMA, *PANEL_EXTRAS)]


def scan_panel(spark: SparkSession, path: str, kind: str, what: str) -> DataFrame:
    """A panel table with the keys and whatever annotations it has, each as ``kind``."""
    table = spark.read.parquet(path)
    return conform(table, PANEL_SCHEMA | dict.fromkeys(annotation_columns(table), kind), what)


def conform(df: DataFrame, schema: dict[str, str], what: str = "table") -> DataFrame:
    """Select ``schema``'s columns from ``df``, casting numeric widths, rejecting anything else."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    missing = [c for c in schema if c not in present]
    if missing:
        raise ValueError(f"{what} lacks required columns {missing}")
    cols = []
    for name, wanted in schema.items():
        have = present[name]
        column = F.col(quoted(name))
        if have == wanted:
            cols.append(column)
        elif have in _NUMERIC and wanted in _NUMERIC:
            cols.append(column.cast(wanted).alias(name))
        elif wanted == "timestamp" and have.startswith("timestamp"):
            cols.append(column.cast("timestamp").alias(name))
        else:
            raise TypeError(f"{what}.{name} is {have}, expected {wanted}")
    return df.select(*cols)


def read_parquet(spark: SparkSession, path: str, schema: dict[str, str], what: str) -> DataFrame:
    return conform(spark.read.parquet(path), schema, what)


def scan_gwas(spark: SparkSession, path: str) -> DataFrame:
    """Association rows, one per (study, tested variant)."""
    return read_parquet(spark, path, GWAS_SCHEMA, "gwas")


def scan_variant_index(spark: SparkSession, path: str) -> DataFrame:
    """Position-to-rsID lookup."""
    return read_parquet(spark, path, VARIANT_INDEX_SCHEMA, "variant index")


def scan_snp_list(spark: SparkSession, path: str, alleles: bool = False) -> DataFrame:
    """SNP allow-list, on request with its alleles. Parquet, or tab-separated text with a header (other columns ignored)."""
    if path.endswith(".parquet") or path.endswith(".parquet/"):
        df = spark.read.parquet(path)
    else:
        df = spark.read.options(header=True, sep="\t").csv(path)
    return conform(df, SNP_ALLELES_SCHEMA if alleles else SNP_LIST_SCHEMA, "snp list")


def scan_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Study paths with their line numbers. Text manifests get line numbers from file order."""
    if path.endswith(".parquet") or path.endswith(".parquet/"):
        return read_parquet(spark, path, MANIFEST_SCHEMA, "manifest")
    lines = spark.read.text(path)
    ordered = lines.select(
        F.col("value").alias("path"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
    ).where(F.length(F.trim("path")) > 0)
    # Line order across splits: file, split start, then position inside the split.
    # A manifest holds one line per study, so one ordered partition is small.
    w = Window.orderBy("_file", "_block", "_seq")
    return ordered.select((F.row_number().over(w) - 1).cast("bigint").alias("line_no"), "path")


def scan_traits(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, TRAITS_SCHEMA, "study traits")


def scan_ld_scores(spark: SparkSession, path: str) -> DataFrame:
    """Reference LD scores, one row per panel SNP, one column per annotation."""
    return scan_panel(spark, path, "double", "ld scores")


def scan_ld_weights(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, LD_WEIGHTS_SCHEMA, "ld weights")


def scan_snp_annot(spark: SparkSession, path: str) -> DataFrame:
    return scan_panel(spark, path, "int", "snp annotations")


def scan_annot_counts(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, ANNOT_COUNTS_SCHEMA, "annotation counts")


def scan_sumstats_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw text sumstats, one row per line, with its file name and line number.

    Stored lines as Parquet, or a folder or pattern of plain or compressed text files.
    """
    if not path.rstrip("/").endswith(".parquet"):
        return read_sumstats_text(spark, path)
    return read_parquet(spark, path, SUMSTATS_FILES_SCHEMA, "sumstats files")


class Tables:
    """The standard dataset layout: ``<root>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def gwas_assoc(self) -> DataFrame:
        return scan_gwas(self.spark, self.path("gwas_assoc"))

    def variant_lookup(self) -> DataFrame:
        return scan_variant_index(self.spark, self.path("variant_lookup"))

    def hm3_snps(self, alleles: bool = False) -> DataFrame:
        return scan_snp_list(self.spark, self.path("hm3_snps"), alleles)

    def study_manifest(self) -> DataFrame:
        return scan_manifest(self.spark, self.path("study_manifest"))

    def study_traits(self) -> DataFrame:
        return scan_traits(self.spark, self.path("study_traits"))

    def ld_scores(self) -> DataFrame:
        return scan_ld_scores(self.spark, self.path("ld_scores"))

    def ld_weights(self) -> DataFrame:
        return scan_ld_weights(self.spark, self.path("ld_weights"))

    def snp_annot(self) -> DataFrame:
        return scan_snp_annot(self.spark, self.path("snp_annot"))

    def annot_counts(self) -> DataFrame:
        return scan_annot_counts(self.spark, self.path("annot_counts"))

    def sumstats_files(self) -> DataFrame:
        return scan_sumstats_files(self.spark, self.path("sumstats_files"))
