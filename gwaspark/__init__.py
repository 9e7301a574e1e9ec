"""gwaspark: GWAS summary statistics munging and LD score regression on Spark.

Every step is a function from DataFrames to DataFrames keyed by study, so one
Spark job can clean and fit any number of studies without bringing
variant-level rows to the Spark driver.
"""

__version__ = "0.1.0"
