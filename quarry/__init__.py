"""quarry: distributed text, log, graph, sorting and statistical-learning jobs on Spark.

Every operator takes and returns Spark DataFrames. Work that grows with the data
runs on executors; only model-sized results (coefficients, moment matrices,
cut keys) ever reach the Spark driver.
"""

__version__ = "0.1.0"
