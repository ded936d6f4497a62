"""smichut: collocation extraction on Apache Spark.

Finds word pairs that occur together more often than chance in large n-gram
and text corpora. Pairs are counted per period (a decade by default), scored
by normalized pointwise mutual information (NPMI) and the strongest pairs of
every period are reported under an absolute or a relative score threshold.

Operators take and return DataFrames and are built from Spark SQL expressions.
Some save an intermediate table, or count a small one, while a query is put
together; only data of bounded size reaches the Spark driver.
"""

__version__ = "0.1.0"
